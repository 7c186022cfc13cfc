-- Requests per method over the whole stored log.
SELECT method, count(*) AS count FROM log_store WHERE method IS NOT NULL GROUP BY 1 ORDER BY count DESC, method
