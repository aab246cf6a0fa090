WITH import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM hourly_stats),
rebuilt_timeline AS {{rebuilt_timeline}}
SELECT grain, site_id, metadata_id, count(*) AS row_count, min(start_ts) AS first_ts, max(start_ts) AS last_ts,
    arg_max(sum, start_ts) FILTER (sum IS NOT NULL) AS last_sum,
    sum(sum::VARCHAR::DECIMAL(38, 15))::VARCHAR::DOUBLE AS sum_total
FROM (
    SELECT 'hourly' AS grain, site_id, metadata_id, start_ts, sum FROM {{upserted_hourly}}
    UNION ALL
    SELECT 'short_term', site_id, metadata_id, start_ts, sum FROM {{shifted_short_term}}
)
GROUP BY ALL
