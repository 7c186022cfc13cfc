-- Stored rows whose minute key is the reviewed key.
SELECT * FROM log_store WHERE time_bucket = '2025-01-20-14-07'
