SELECT * FROM {{backfill_hourly_stats}}
