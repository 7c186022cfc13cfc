-- Requests of each host, cut where more than 30 minutes pass without one.
WITH rows AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true) AS opens
    FROM log_store WHERE host IS NOT NULL AND time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY time)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY time) AS visit FROM rows
)
SELECT host, min(time) AS visit_start, max(time) AS visit_end, count(*) AS requests,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400) AS errors,
       first(url ORDER BY time, url NULLS LAST) AS entry_url
FROM numbered GROUP BY host, visit
