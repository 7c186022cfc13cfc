-- Lake rows of the lake day (2025-01-20 UTC).
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS log_hour
FROM log_store
WHERE time >= TIMESTAMPTZ '2025-01-20 00:00:00+00:00' AND time < TIMESTAMPTZ '2025-01-21 00:00:00+00:00'
