-- The ten most requested URLs of every minute of the stored log.
SELECT * FROM (
    SELECT time_minute, CAST(row_number() OVER (PARTITION BY time_minute ORDER BY count DESC, url) AS INTEGER) AS rank,
           url, count
    FROM (SELECT date_trunc('minute', time) AS time_minute, url, count(*) AS count FROM log_store
          WHERE time IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
