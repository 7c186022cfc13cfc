-- Stored requests with a status of 400 or more.
SELECT * FROM log_store WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400
