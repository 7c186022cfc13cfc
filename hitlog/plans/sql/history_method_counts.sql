-- Requests per method since the history cutoff.
WITH @typed_extract@
SELECT method, count(*) AS count FROM typed_extract
WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00' AND method IS NOT NULL
GROUP BY 1 ORDER BY count DESC, method
