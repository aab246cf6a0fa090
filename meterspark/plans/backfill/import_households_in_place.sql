WITH import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM hourly_stats),
rebuilt_timeline AS {{rebuilt_timeline}},
readiness AS (SELECT site_id, max(epoch_us(loaded_at)) AS ready FROM readings GROUP BY ALL),
pilot AS (
    SELECT site_id FROM readiness
    SEMI JOIN sensors USING (site_id) SEMI JOIN hourly_stats USING (site_id) SEMI JOIN short_term_stats USING (site_id)
    WHERE ready IS NOT NULL ORDER BY ready, site_id LIMIT 1
), changes AS (
    SELECT 'hourly' AS grain, site_id, metadata_id, ts AS start_ts,
        if(origin = 'recorded', 'update', 'insert') AS action, created_ts, value AS state, old_sum, new_sum AS sum
    FROM rebuilt_timeline WHERE repair != 'baseline'
    UNION ALL
    SELECT 'short_term', site_id, metadata_id, start_ts, 'update', created_ts, state, old_sum, sum
    FROM {{shifted_short_term}}
)
SELECT
    CASE WHEN site_id IN (FROM pilot) THEN 1 WHEN ready < epoch_us(TIMESTAMP '2024-04-11') THEN 2 ELSE 3 END AS run_no,
    changes.*
FROM changes LEFT JOIN readiness USING (site_id) WHERE sum IS DISTINCT FROM old_sum
