-- Mean latency of every minute of the stored log, empty minutes included.
WITH kept AS (SELECT date_trunc('minute', time) AS time_minute, latency FROM log_store WHERE time IS NOT NULL),
spine AS (SELECT unnest(generate_series(min(time_minute), max(time_minute), INTERVAL 1 MINUTE)) AS time_minute FROM kept)
SELECT s.time_minute, avg(k.latency) AS avg_latency
FROM spine s LEFT JOIN kept k ON k.time_minute = s.time_minute GROUP BY 1
