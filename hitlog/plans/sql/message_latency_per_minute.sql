-- Mean latency per event minute holding records, over all topic records.
WITH @parsed_messages@
SELECT date_trunc('minute', time) AS time_minute, avg(latency) AS avg_latency
FROM parsed_messages WHERE time IS NOT NULL GROUP BY 1
