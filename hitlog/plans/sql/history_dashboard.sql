-- The five history panels since the cutoff, stacked as (panel, time_minute, label, value).
WITH @typed_extract@,
kept AS (SELECT date_trunc('minute', time) AS time_minute, * EXCLUDE (time) FROM typed_extract
         WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00'),
spine AS (SELECT unnest(generate_series(min(time_minute), max(time_minute), INTERVAL 1 MINUTE)) AS time_minute FROM kept)
SELECT 'latency_per_minute' AS panel, s.time_minute, CAST(NULL AS VARCHAR) AS label, avg(k.latency) AS value
FROM spine s LEFT JOIN kept k ON k.time_minute = s.time_minute GROUP BY s.time_minute
UNION ALL
SELECT 'requests_by_minute_method', time_minute, method, count(*) FROM kept WHERE method IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'method_counts', NULL, method, count(*) FROM kept WHERE method IS NOT NULL GROUP BY 3
UNION ALL
SELECT * FROM (SELECT 'top_urls', NULL, url, count(*) AS value FROM kept WHERE url IS NOT NULL
               GROUP BY 3 ORDER BY value DESC, url LIMIT 5)
UNION ALL
SELECT 'error_distribution', NULL, response, count(*) FROM kept WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400 GROUP BY 3
