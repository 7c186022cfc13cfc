SELECT tick AS refresh_time, date_trunc('minute', tick) AS time_minute, count(s.minute) AS requests,
  count(s.minute) FILTER (s.is_error) AS errors, max(s."time") AS last_request
FROM range(TIMESTAMPTZ '2025-01-20 14:10:00+00', TIMESTAMPTZ '2025-01-20 14:20:00+00', INTERVAL 10 SECOND) AS t(tick)
LEFT JOIN (
  SELECT "time", date_trunc('minute', "time") AS minute,
    coalesce(regexp_full_match(trim(response), '[+-]?\d+') AND TRY_CAST(trim(response) AS BIGINT) >= 400, false) AS is_error
  FROM log_store
) s ON s.minute = date_trunc('minute', tick)
GROUP BY ALL
