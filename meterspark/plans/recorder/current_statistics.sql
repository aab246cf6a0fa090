-- Both statistics tables in the shape of a snapshot.
SELECT site_id, metadata_id, 'hourly' AS grain, start_ts, created_ts, state, sum FROM hourly_stats
UNION ALL
SELECT site_id, metadata_id, 'short_term', start_ts, created_ts, state, sum FROM short_term_stats
