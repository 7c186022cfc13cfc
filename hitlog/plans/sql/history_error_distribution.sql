-- Error responses per status since the history cutoff, with shares of all errors.
WITH @typed_extract@,
errs AS (SELECT response, count(*) AS count FROM typed_extract
         WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00' AND TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400
         GROUP BY 1)
SELECT response, count, count / sum(count) OVER () AS share FROM errs
