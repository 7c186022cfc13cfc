-- Requests per UTC minute and method over the whole stored log.
SELECT date_trunc('minute', time) AS time_minute, method, count(*) AS count
FROM log_store WHERE time IS NOT NULL AND method IS NOT NULL GROUP BY 1, 2
