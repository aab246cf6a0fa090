SELECT s.* FROM (
    SELECT site_id, metadata_id, floor(start_ts / 3600)::BIGINT * 3600 AS hour_ts, count(*) AS row_count,
        arg_max(state, start_ts) FILTER (state IS NOT NULL) AS state,
        arg_max(sum, start_ts) FILTER (sum IS NOT NULL) AS sum,
        avg(mean) AS mean
    FROM short_term_stats GROUP BY ALL
) s
ANTI JOIN hourly_stats h ON h.site_id = s.site_id AND h.metadata_id = s.metadata_id AND h.start_ts = s.hour_ts
