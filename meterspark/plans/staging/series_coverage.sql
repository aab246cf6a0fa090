SELECT site_id, channel, resolution, line_count, incomplete, load_count,
    coalesce(time_count, 0) AS time_count, first_ts, last_ts, usual_step
FROM (
    SELECT site_id, channel, resolution, count(DISTINCT reading_id) AS line_count,
        count(DISTINCT reading_id) FILTER ((isfinite(ts) AND isfinite(value)) IS NOT TRUE) AS incomplete,
        count(DISTINCT load_id) AS load_count
    FROM readings GROUP BY ALL
) LEFT JOIN (
    SELECT site_id, channel, resolution, usual_step, count(*) AS time_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {{staged_steps}} GROUP BY ALL
) USING (site_id, channel, resolution)
