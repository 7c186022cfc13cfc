-- The lake read back: every stored row with its UTC date and hour.
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS log_hour
FROM log_store
