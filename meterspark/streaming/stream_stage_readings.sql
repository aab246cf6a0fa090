SELECT site_id, channel, resolution, ts, value, reading_id, load_id
FROM {{plausible_readings}}
QUALIFY row_number() OVER (PARTITION BY site_id, channel, resolution, ts ORDER BY reading_id) = 1
