-- Distinct complete readings whose rounded time is plausible.
SELECT DISTINCT reading_id, site_id, channel, resolution, round(ts)::BIGINT AS ts, value, load_id
FROM readings
WHERE isfinite(value) AND round(ts) BETWEEN 0 AND 4102358400
