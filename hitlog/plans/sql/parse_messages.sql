-- Every topic record parsed into a typed log row, with partition and offset.
WITH @parsed_messages@
SELECT "partition", "offset", host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, raw
FROM parsed_messages
