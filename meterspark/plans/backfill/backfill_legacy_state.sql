WITH import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM hourly_stats),
rebuilt_timeline AS {{rebuilt_timeline}}
SELECT site_id, metadata_id, start_ts, created_ts, if(inserted, sum, state) AS state, sum, mean
FROM {{upserted_hourly}}
