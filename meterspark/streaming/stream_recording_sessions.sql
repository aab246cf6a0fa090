WITH marked AS (
    SELECT *, start_ts - lag(start_ts) OVER (PARTITION BY site_id ORDER BY start_ts) > 3600 AS opens FROM hourly_stats
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY site_id ORDER BY start_ts) AS session_no FROM marked
)
SELECT site_id, min(start_ts) AS from_ts, max(start_ts) AS to_ts, count(*) AS row_count,
    count(DISTINCT metadata_id) AS sensor_count
FROM numbered GROUP BY site_id, session_no
