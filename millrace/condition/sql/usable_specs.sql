-- The specs that can be measured against.
SELECT sensor_type, nominal_mean, nominal_sd
FROM sensor_specs
WHERE isfinite(nominal_mean) AND isfinite(nominal_sd) AND nominal_sd > 0
