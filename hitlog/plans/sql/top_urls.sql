-- The ten most requested URLs over the whole stored log.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS count
FROM log_store WHERE url IS NOT NULL GROUP BY url ORDER BY rank LIMIT 10
