-- One latency point per stored request with a time.
SELECT time, latency FROM log_store WHERE time IS NOT NULL ORDER BY time
