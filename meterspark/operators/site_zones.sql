-- The sites whose time zone is known.
SELECT site_id, time_zone FROM sites WHERE time_zone IN (SELECT name FROM pg_timezone_names())
