-- The ten most requested URLs over all topic records.
WITH @parsed_messages@
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank, url, count(*) AS count
FROM parsed_messages WHERE url IS NOT NULL GROUP BY url ORDER BY rank LIMIT 10
