WITH interval_usage AS (SELECT * FROM {{csv_readings}} WHERE accepted AND layout = 'inverter_csv')
SELECT * FROM {{accumulated_usage}}
