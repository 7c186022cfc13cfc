-- Error records per status over all topic records, with shares of all errors.
WITH @parsed_messages@,
errs AS (SELECT response, count(*) AS count FROM parsed_messages WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400 GROUP BY 1)
SELECT response, count, count / sum(count) OVER () AS share FROM errs
