WITH once AS {{backfill_hourly_stats}},
import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM once),
rebuilt_timeline AS {{rebuilt_timeline}},
compared AS (
    SELECT site_id, metadata_id, start_ts, twice.inserted,
        NOT twice.inserted AND ((once.sum IS NULL) != (twice.sum IS NULL)
            OR abs(once.sum::VARCHAR::DECIMAL(37, 15) - twice.sum::VARCHAR::DECIMAL(37, 15)) > 0.0005) AS differs
    FROM {{upserted_hourly}} twice LEFT JOIN once USING (site_id, metadata_id, start_ts)
)
SELECT site_id, metadata_id, count(*) FILTER (NOT inserted) AS row_count, count(*) FILTER (inserted) AS added,
    count(*) FILTER (differs) AS changed, min(start_ts) FILTER (differs) AS first_changed_ts
FROM compared GROUP BY ALL HAVING row_count > 0
