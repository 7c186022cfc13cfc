-- One latency point per request of the reviewed minute.
SELECT time, latency FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00' ORDER BY time
