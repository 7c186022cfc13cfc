-- Mean latency of every minute since the history cutoff, empty minutes included.
WITH @typed_extract@,
kept AS (SELECT date_trunc('minute', time) AS time_minute, latency FROM typed_extract
         WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00'),
spine AS (SELECT unnest(generate_series(min(time_minute), max(time_minute), INTERVAL 1 MINUTE)) AS time_minute FROM kept)
SELECT s.time_minute, avg(k.latency) AS avg_latency
FROM spine s LEFT JOIN kept k ON k.time_minute = s.time_minute
GROUP BY 1
