-- Stored rows whose minute key is missing or differs from the UTC minute of their time.
SELECT * FROM (
    SELECT *, strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS expected_bucket
    FROM log_store WHERE time IS NOT NULL)
WHERE time_bucket IS NULL OR time_bucket <> expected_bucket
