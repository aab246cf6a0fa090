SELECT site_id, channel, ts,
    (value::VARCHAR::DECIMAL(21, 9) * coalesce(factor, 1)::VARCHAR::DECIMAL(16, 9))::VARCHAR::DOUBLE AS value
FROM {{csv_readings}}
WHERE accepted AND layout = 'custom_csv' AND NOT regexp_matches(coalesce(status, ''), 'estimated|void')
