WITH marked AS (
    SELECT site_id, metadata_id, start_ts, state, lead(start_ts) OVER w IS NULL AS is_last,
        (state = lag(state) OVER w AND start_ts - lag(start_ts) OVER w <= 3600) IS NOT TRUE AS opens
    FROM hourly_stats WHERE isfinite(state)
    WINDOW w AS (PARTITION BY site_id, metadata_id ORDER BY start_ts)
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY site_id, metadata_id ORDER BY start_ts) AS run_no FROM marked
)
SELECT site_id, metadata_id, min(start_ts) AS from_ts, max(start_ts) AS to_ts, state, count(*) AS row_count,
    bool_or(is_last) AS ongoing
FROM numbered WHERE state != 0
GROUP BY site_id, metadata_id, run_no, state HAVING to_ts - from_ts >= 172800
