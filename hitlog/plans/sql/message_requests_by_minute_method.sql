-- Requests per event minute and method over all topic records.
WITH @parsed_messages@
SELECT date_trunc('minute', time) AS time_minute, method, count(*) AS count
FROM parsed_messages WHERE time IS NOT NULL AND method IS NOT NULL GROUP BY 1, 2
