SELECT s.site_id, channel, trunc(start_ts)::BIGINT AS ts, state AS value
FROM sensors s JOIN hourly_stats h ON h.site_id = s.site_id AND h.metadata_id = s.sensor_id
