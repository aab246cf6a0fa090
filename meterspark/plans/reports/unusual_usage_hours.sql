WITH centred AS (
    SELECT site_id, metadata_id, start_ts, usage::DOUBLE AS used, (floor(start_ts / 3600) % 24 + 24) % 24 AS hour,
        round(median(usage::DOUBLE) OVER w, 6) AS typical
    FROM {{hourly_usage}}
    WINDOW w AS (PARTITION BY site_id, metadata_id, hour)
    QUALIFY count(*) OVER w >= 7
), scaled AS (
    SELECT *, round(median(abs(used - typical)) OVER (PARTITION BY site_id, metadata_id, hour), 6) AS spread
    FROM centred
)
SELECT site_id, metadata_id, start_ts, used AS usage, typical, spread, 0.6745 * (used - typical) / spread AS score
FROM scaled WHERE spread > 0 AND round(abs(score), 9) > 3.5
