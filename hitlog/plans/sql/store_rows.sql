-- Dated records as the serving store receives them.
WITH @parsed_messages@
SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM parsed_messages WHERE time IS NOT NULL
