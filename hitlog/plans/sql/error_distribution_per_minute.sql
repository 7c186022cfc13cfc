-- Error responses per status of every minute of the stored log, with shares of that minute's errors.
WITH errs AS (SELECT date_trunc('minute', time) AS time_minute, response, count(*) AS count FROM log_store
              WHERE time IS NOT NULL AND TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400 GROUP BY 1, 2)
SELECT time_minute, response, count, count / sum(count) OVER (PARTITION BY time_minute) AS share FROM errs
