WITH instants AS (
-- include models/sql/complete_instants.sql
), examples AS (
    SELECT *, event_time < TIMESTAMP '2025-06-08' AS trains
    FROM instants JOIN machines USING (device_id)
), moments AS (
    SELECT device_type, avg(t) AS mean_t, avg(v) AS mean_v, avg(p) AS mean_p,
           var_pop(v) AS vv, var_pop(p) AS pp, covar_pop(v, p) AS vp,
           covar_pop(t, v) AS tv, covar_pop(t, p) AS tp
    FROM examples
    WHERE trains
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(v) < max(v) AND min(p) < max(p)
), models AS (
    SELECT device_type,
           (tv * pp - tp * vp) / (vv * pp - vp * vp) AS vibration_coef,
           (tp * vv - tv * vp) / (vv * pp - vp * vp) AS pressure_coef,
           mean_t - vibration_coef * mean_v - pressure_coef * mean_p AS intercept
    FROM moments
    WHERE vv * pp - vp * vp > 1e-12 * vv * pp
), errors AS (
    SELECT *, (t - intercept - vibration_coef * v - pressure_coef * p) ** 2 AS squared
    FROM examples JOIN models USING (device_type)
)
SELECT device_type, count(*) FILTER (trains) AS train_count,
       count(*) FILTER (NOT trains) AS test_count, intercept, vibration_coef, pressure_coef,
       sqrt(avg(squared) FILTER (trains)) AS train_rmse,
       sqrt(avg(squared) FILTER (NOT trains)) AS test_rmse
FROM errors
GROUP BY ALL
