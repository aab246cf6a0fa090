SELECT site_id, channel, ts, value FROM {{csv_readings}} WHERE accepted AND layout = 'coop_csv'
