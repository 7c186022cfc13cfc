-- Error responses of the reviewed minute per status, with shares of the minute's errors.
WITH errs AS (SELECT response, count(*) AS count FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00' AND TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400 GROUP BY 1)
SELECT response, count, count / sum(count) OVER () AS share FROM errs
