WITH import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM hourly_stats),
rebuilt_timeline AS {{rebuilt_timeline}}
SELECT * EXCLUDE (inserted) FROM {{upserted_hourly}}
