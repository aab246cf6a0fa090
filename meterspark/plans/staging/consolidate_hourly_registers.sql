SELECT site_id, channel, resolution, ts - ts % 3600 AS hour_ts,
    arg_max(value, ts) AS value, max(ts) AS last_ts, count(*) AS reading_count
FROM {{staged_steps}}
GROUP BY ALL
