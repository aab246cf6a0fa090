WITH times AS (
    SELECT site_id, channel, resolution, load_id, ts, arg_min(value, reading_id) AS value
    FROM {{plausible_readings}} GROUP BY ALL
), loads AS (
    SELECT site_id, channel, resolution, load_id, min(ts) AS first_ts, max(ts) AS last_ts, list(ts) AS held,
        arg_min(value::VARCHAR::DECIMAL(37, 15), ts) AS first_reading,
        arg_max(value::VARCHAR::DECIMAL(37, 15), ts) AS last_reading
    FROM times GROUP BY ALL
)
SELECT site_id, channel, resolution, load_id, lag(load_id) OVER w AS previous_load_id,
    first_ts - lag(last_ts) OVER w AS gap_seconds,
    round(first_reading - lag(last_reading) OVER w, 3)::DOUBLE AS value_jump,
    len(list_intersect(held, lag(held) OVER w)) AS shared_times
FROM loads
WINDOW w AS (PARTITION BY site_id, channel, resolution ORDER BY first_ts, load_id)
QUALIFY previous_load_id IS NOT NULL
