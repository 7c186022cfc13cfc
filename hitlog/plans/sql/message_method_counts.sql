-- Requests per method over all topic records.
WITH @parsed_messages@
SELECT method, count(*) AS count FROM parsed_messages WHERE method IS NOT NULL GROUP BY 1 ORDER BY count DESC, method
