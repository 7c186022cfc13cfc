-- Requests per exact URL over the whole stored log.
SELECT url, count(*) AS count FROM log_store WHERE url IS NOT NULL GROUP BY 1 ORDER BY count DESC, url
