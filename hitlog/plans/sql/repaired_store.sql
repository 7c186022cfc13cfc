-- Stored rows with the minute key that their time gives.
SELECT * REPLACE (coalesce(strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M'), time_bucket) AS time_bucket) FROM log_store
