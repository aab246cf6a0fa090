WITH history AS {{clean_history}}
SELECT site_id, channel, ts AS hour_ts, value, false AS estimated FROM history WHERE ts % 3600 = 0
UNION ALL
SELECT site_id, channel, hour_ts,
    previous_value + (value - previous_value) * (hour_ts - previous_ts) / (ts - previous_ts), true
FROM (
    SELECT *, unnest(range(previous_ts - previous_ts % 3600 + 3600, ts, 3600)) AS hour_ts
    FROM history WHERE ts - previous_ts <= 172800 AND change BETWEEN 0 AND cutoff_invalid_value
)
