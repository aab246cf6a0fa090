-- The first loaded reading of each series and time, the one before it, and the series' usual step.
WITH steps AS (
    SELECT *, ts - lag(ts) OVER w AS step, lag(value) OVER w AS previous_value
    FROM (
        SELECT site_id, channel, resolution, ts, arg_min(value, reading_id) AS value
        FROM {{plausible_readings}} GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY site_id, channel, resolution ORDER BY ts)
), usual AS (
    SELECT site_id, channel, resolution, step AS usual_step
    FROM steps WHERE step IS NOT NULL GROUP BY site_id, channel, resolution, step
    QUALIFY row_number() OVER (PARTITION BY site_id, channel, resolution ORDER BY count(*) DESC, step) = 1
)
SELECT * FROM steps LEFT JOIN usual USING (site_id, channel, resolution)
