WITH lines AS (
    SELECT DISTINCT reading_id, site_id, channel, resolution, round(ts) AS ts, s.sensor_id,
        CASE
            WHEN s.sensor_id IS NULL THEN 'no_settings'
            WHEN (isfinite(ts) AND isfinite(value) AND resolution IN ('high', 'low')) IS NOT TRUE THEN 'incomplete'
        END AS refusal
    FROM readings LEFT JOIN {{handled_sensors}} s USING (site_id, channel)
), judged AS (
    SELECT site_id, channel, ts,
        CASE
            WHEN refusal IS NOT NULL THEN refusal
            WHEN reading_id > min(reading_id) OVER (PARTITION BY site_id, channel, refusal, resolution, ts)
                THEN 'duplicate'
            WHEN resolution = 'low' AND ts >= coalesce(
                min(ts) FILTER (resolution = 'high') OVER (PARTITION BY site_id, channel, refusal), 1713139200)
                THEN 'low_superseded'
            WHEN ts >= first_recorded THEN 'already_recorded'
        END AS dropped
    FROM lines LEFT JOIN (
        SELECT site_id, metadata_id AS sensor_id, min(start_ts) AS first_recorded FROM hourly_stats GROUP BY ALL
    ) USING (site_id, sensor_id)
)
SELECT site_id, channel, outcome, count(*) AS row_count
FROM (
    SELECT *, coalesce(dropped,
        if(ts = min(ts) OVER (PARTITION BY site_id, channel, dropped), 'baseline', 'inserted')) AS outcome
    FROM judged
)
GROUP BY ALL
