-- The change log with each event once.
SELECT DISTINCT * FROM change_log
