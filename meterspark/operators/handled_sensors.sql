-- The settings rows that the import acts on.
SELECT *, false AS leading_baseline_only FROM sensors
QUALIFY count(*) OVER (PARTITION BY site_id, sensor_id) = 1 AND correction > 0
