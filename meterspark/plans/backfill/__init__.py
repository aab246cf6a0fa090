"""Jobs that backfill history into the statistics tables, or validate a backfill."""
