-- The raw-record archive read back: records unchanged with UTC arrival date and hour.
SELECT "partition", "offset", "timestamp", value,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrive_date,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS arrive_hour
FROM log_messages
