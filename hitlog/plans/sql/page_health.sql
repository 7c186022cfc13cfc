-- Requests, errors and exact latency percentiles of each page.
SELECT regexp_extract(url, '(?s)^[^?#]*') AS page, count(*) AS requests,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400) AS errors,
       quantile_disc(latency, 0.5) AS latency_p50, quantile_disc(latency, 0.95) AS latency_p95,
       quantile_disc(latency, 0.99) AS latency_p99
FROM log_store WHERE url IS NOT NULL GROUP BY 1
