-- The five most requested URLs since the history cutoff.
WITH @typed_extract@
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS count
FROM typed_extract
WHERE time >= TIMESTAMPTZ '2025-01-23 21:00:00+00:00' AND url IS NOT NULL
GROUP BY url ORDER BY rank LIMIT 5
