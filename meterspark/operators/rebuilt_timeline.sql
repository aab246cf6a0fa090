-- The repaired timeline of an import. It reads these tables, which each variant of the import defines:
--   import_readings (site_id, channel, resolution, ts, value, precedence; the least precedence wins)
--   import_settings (handled settings rows, and leading_baseline_only)
--   import_recorded (hourly rows)
WITH deduplicated AS (
    SELECT r.site_id, s.sensor_id AS metadata_id, r.resolution, round(r.ts) + 0 AS ts,
        -- The second rounding decides; the first only removes the noise of binary division.
        round((arg_min(r.value, r.precedence) / s.correction)::VARCHAR::DECIMAL(38, 9), 3)::DOUBLE AS value
    FROM import_readings r JOIN import_settings s USING (site_id, channel)
    WHERE isfinite(r.ts) AND isfinite(r.value) AND r.resolution IN ('high', 'low')
    GROUP BY r.site_id, s.sensor_id, r.resolution, round(r.ts) + 0, s.correction
), merged AS (
    SELECT * FROM deduplicated
    QUALIFY resolution = 'high' OR ts < coalesce(
        min(if(resolution = 'high', ts, NULL)) OVER (PARTITION BY site_id, metadata_id), 1713139200)
), stitched AS (
    SELECT site_id, metadata_id, ts, resolution AS origin, value, NULL::DOUBLE AS old_sum, ts AS created_ts
    FROM merged LEFT JOIN (
        SELECT site_id, metadata_id, min(start_ts) AS first_recorded FROM import_recorded GROUP BY ALL
    ) USING (site_id, metadata_id)
    WHERE first_recorded IS NULL OR ts < first_recorded
    UNION ALL
    SELECT h.site_id, h.metadata_id, h.start_ts, 'recorded', h.state, h.sum, h.created_ts
    FROM import_recorded h JOIN import_settings s ON s.site_id = h.site_id AND s.sensor_id = h.metadata_id
), differenced AS (
    SELECT *,
        CASE WHEN old_sum IS NULL
            THEN value::VARCHAR::DECIMAL(37, 15) - (lag(value) OVER w)::VARCHAR::DECIMAL(37, 15)
            ELSE old_sum::VARCHAR::DECIMAL(37, 15) - coalesce(lag(old_sum) OVER w, 0)::VARCHAR::DECIMAL(37, 15)
        END AS raw_delta,
        row_number() OVER w AS place,
        old_sum IS NULL AND sum((old_sum IS NULL)::INTEGER) OVER w = 1 AS earliest_sumless,
        old_sum IS NOT NULL AND coalesce(lag(old_sum IS NULL) OVER w, false) AS at_seam
    FROM stitched
    WINDOW w AS (PARTITION BY site_id, metadata_id ORDER BY ts)
), judged AS (
    SELECT d.*, s.cutoff_invalid_value,
        CASE
            WHEN earliest_sumless AND (place = 1 OR NOT s.leading_baseline_only) THEN 'baseline'
            WHEN raw_delta IS NULL THEN 'undefined'
            WHEN raw_delta < 0 AND value < s.cutoff_new_meter THEN 'reset'
            WHEN raw_delta < 0 THEN 'negative'
            WHEN raw_delta > s.cutoff_invalid_value::VARCHAR::DECIMAL(37, 15) THEN 'too_large'
            WHEN at_seam THEN 'seam'
            ELSE 'none'
        END AS repair,
        if(repair = 'reset', value::VARCHAR::DECIMAL(37, 15), raw_delta) AS proposed
    FROM differenced d JOIN import_settings s ON s.site_id = d.site_id AND s.sensor_id = d.metadata_id
), repaired AS (
    SELECT *, if(proposed BETWEEN 0 AND cutoff_invalid_value::VARCHAR::DECIMAL(37, 15), proposed, 0) AS delta
    FROM judged WHERE repair != 'baseline'
)
SELECT site_id, metadata_id, ts, origin, value, old_sum, created_ts, repair,
    round(raw_delta, 3)::DOUBLE AS raw_delta, round(delta, 3)::DOUBLE AS delta,
    round(sum(delta) OVER (PARTITION BY site_id, metadata_id ORDER BY ts), 3)::DOUBLE AS new_sum
FROM repaired
UNION ALL
SELECT site_id, metadata_id, ts, origin, value, old_sum, created_ts, repair, NULL, NULL, NULL
FROM judged WHERE repair = 'baseline'
