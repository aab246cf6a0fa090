SELECT site_id, channel, ts, value, file_id
FROM {{csv_readings}}
WHERE layout IN ('daily_csv', 'coop_csv', 'grid_csv') AND ends_with(file_name, '.csv') AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, channel, ts ORDER BY file_id DESC, line_no DESC) = 1
