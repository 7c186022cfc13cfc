-- The ten most requested URLs of the reviewed minute.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS count
FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00' AND url IS NOT NULL GROUP BY url ORDER BY rank LIMIT 10
