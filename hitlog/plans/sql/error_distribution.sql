-- Error responses per status over the whole stored log, with shares of all errors.
WITH errs AS (SELECT response, count(*) AS count FROM log_store WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400 GROUP BY 1)
SELECT response, count, count / sum(count) OVER () AS share FROM errs
