-- Stored rows of the reviewed calendar minute (by time), with time_minute.
SELECT *, date_trunc('minute', time) AS time_minute FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00'
