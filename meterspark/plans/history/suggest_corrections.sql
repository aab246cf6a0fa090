SELECT site_id, channel, sensor_id, pairs, correction, correction * factor AS suggested_correction
FROM (SELECT *, pow(1000, round(log10(median_ratio) / 3)) AS factor FROM {{overlap_reconciliation}})
JOIN sensors USING (site_id, channel)
WHERE factor != 1 AND abs(median_ratio / factor - 1) <= 0.01
