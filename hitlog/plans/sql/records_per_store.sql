-- Records in the serving table, the lake (both by event time) and the raw archive (by arrival).
WITH @parsed_messages@,
placed AS (
    SELECT 'serving' AS destination, time AS moment FROM parsed_messages WHERE time IS NOT NULL
    UNION ALL SELECT 'lake', time FROM parsed_messages
    UNION ALL SELECT 'raw', "timestamp" FROM log_messages
)
SELECT destination, CAST(moment AT TIME ZONE 'UTC' AS DATE) AS log_date,
       CAST(hour(moment AT TIME ZONE 'UTC') AS INTEGER) AS log_hour, count(*) AS records
FROM placed GROUP BY ALL
