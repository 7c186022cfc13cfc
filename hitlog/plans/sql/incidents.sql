-- Runs of five-minute slots with at least ten requests, half or more of them errors.
WITH rows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time) AS slot, response, url, latency,
           coalesce(TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400, false) AS failed
    FROM log_store WHERE time IS NOT NULL
),
slots AS (
    SELECT slot, slot - INTERVAL 5 MINUTE * row_number() OVER (ORDER BY slot) AS incident
    FROM rows GROUP BY slot HAVING count(*) >= 10 AND 2 * count(*) FILTER (failed) >= count(*)
),
hit AS (SELECT * FROM rows JOIN slots USING (slot)),
responses AS (
    SELECT incident, response FROM hit WHERE failed GROUP BY incident, response
    QUALIFY row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, response) = 1
),
urls AS (
    SELECT incident, url FROM hit WHERE failed AND url IS NOT NULL GROUP BY incident, url
    QUALIFY row_number() OVER (PARTITION BY incident ORDER BY count(*) DESC, url) = 1
)
SELECT min(slot) AS incident_start, max(slot) + INTERVAL 5 MINUTE AS incident_end, count(*) AS requests,
       count(*) FILTER (failed) AS errors, avg(latency) AS avg_latency,
       any_value(r.response) AS top_response, any_value(u.url) AS top_url
FROM hit LEFT JOIN responses r USING (incident) LEFT JOIN urls u USING (incident) GROUP BY incident
