-- Every monitor sample with a finite reading, once.
SELECT DISTINCT * FROM db_telemetry WHERE isfinite(reading)
