WITH import_readings AS (SELECT *, -reading_id AS precedence FROM readings),
import_settings AS (SELECT * REPLACE (true AS leading_baseline_only) FROM {{handled_sensors}}),
import_recorded AS (SELECT * FROM hourly_stats)
SELECT site_id, metadata_id, ts AS start_ts, if(origin = 'recorded', 'update', 'insert') AS action,
    created_ts, value AS state, new_sum AS sum
FROM {{rebuilt_timeline}}
WHERE repair != 'baseline'
