-- Per event minute: records, records that arrived after the minute ended, largest delay in seconds.
WITH @parsed_messages@
SELECT date_trunc('minute', time) AS time_minute,
       count(*) AS records,
       count(*) FILTER (WHERE "timestamp" >= date_trunc('minute', time) + INTERVAL 1 MINUTE) AS late_records,
       max((epoch_us("timestamp") - epoch_us(time)) / 1000000.0) AS max_delay_seconds
FROM parsed_messages WHERE time IS NOT NULL GROUP BY 1
