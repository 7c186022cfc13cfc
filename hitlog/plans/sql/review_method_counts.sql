-- Requests per method in the reviewed minute.
SELECT method, count(*) AS count FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00' AND method IS NOT NULL
GROUP BY 1 ORDER BY count DESC, method
