SELECT * FROM {{backfill_in_batches}}
