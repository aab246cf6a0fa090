SELECT site_id, channel, ts, sensor_id, resolution, value FROM {{clean_history}}
