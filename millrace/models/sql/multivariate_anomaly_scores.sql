WITH instants AS (
-- include models/sql/complete_instants.sql
), moments AS (
    SELECT device_id, avg(t) AS mean_t, avg(v) AS mean_v, avg(p) AS mean_p,
           var_samp(t) AS tt, var_samp(v) AS vv, var_samp(p) AS pp,
           covar_samp(t, v) AS tv, covar_samp(t, p) AS tp, covar_samp(v, p) AS vp
    FROM instants
    WHERE event_time < TIMESTAMP '2025-06-08'
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(t) < max(t) AND min(v) < max(v) AND min(p) < max(p)
), centred AS (
    SELECT *, t - mean_t AS x, v - mean_v AS y, p - mean_p AS z,
           tt * (vv * pp - vp * vp) - tv * (tv * pp - vp * tp) + tp * (tv * vp - vv * tp) AS det
    FROM instants JOIN moments USING (device_id)
    WHERE event_time >= TIMESTAMP '2025-06-08'
)
SELECT device_id, event_time,
       (x * x * (vv * pp - vp * vp) + y * y * (tt * pp - tp * tp) + z * z * (tt * vv - tv * tv)
        + 2 * x * y * (tp * vp - tv * pp) + 2 * x * z * (tv * vp - tp * vv)
        + 2 * y * z * (tv * tp - tt * vp)) / det AS anomaly_score,
       anomaly_score > 16.27 AS is_anomaly
FROM centred
WHERE det > 1e-12 * tt * vv * pp
