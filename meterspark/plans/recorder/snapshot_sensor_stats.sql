SELECT c.* FROM {{current_statistics}} c SEMI JOIN sensors s ON s.site_id = c.site_id AND s.sensor_id = c.metadata_id
