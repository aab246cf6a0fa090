-- Each configured channel's clean history, with its settings and the change from the reading before.
WITH converted AS (
    SELECT site_id, channel, ts, sensor_id, resolution, cutoff_new_meter, cutoff_invalid_value,
        -- The second rounding decides; the first only removes the noise of binary division.
        round((value / correction)::VARCHAR::DECIMAL(38, 9), 3)::DOUBLE AS value
    FROM {{plausible_readings}} JOIN sensors USING (site_id, channel)
    WHERE correction > 0 AND resolution IN ('high', 'low')
    QUALIFY row_number() OVER (PARTITION BY site_id, channel, resolution, ts ORDER BY reading_id) = 1
), merged AS (
    SELECT * FROM converted
    QUALIFY resolution = 'high'
        OR ts < coalesce(min(ts) FILTER (resolution = 'high') OVER (PARTITION BY site_id, channel), 1713139200)
), linked AS (
    SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value
    FROM merged WINDOW w AS (PARTITION BY site_id, channel ORDER BY ts)
)
SELECT *, round(value::VARCHAR::DECIMAL(37, 15) - previous_value::VARCHAR::DECIMAL(37, 15), 3)::DOUBLE AS change
FROM linked
