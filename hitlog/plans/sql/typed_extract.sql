-- Fragment: the text extract typed by the extract rules (used as a CTE).
typed_extract AS (
    SELECT
        host,
        CASE WHEN regexp_full_match(time_txt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(time_txt, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN time_txt
                                ELSE time_txt || '+00:00' END AS TIMESTAMPTZ) END AS time,
        time_bucket, method, url, response,
        CASE WHEN regexp_full_match(bytes_txt, '\s*([+-]?)(\d*)(\.0*)?\s*') AND regexp_matches(bytes_txt, '\d')
             THEN TRY_CAST(regexp_extract(bytes_txt, '^\s*([+-]?)', 1)
                           || coalesce(nullif(regexp_extract(bytes_txt, '^\s*[+-]?(\d*)', 1), ''), '0') AS INTEGER) END AS bytes,
        referer, useragent,
        TRY_CAST(regexp_extract(latency_txt, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE) AS latency
    FROM (
        SELECT
            NULLIF(host, '') AS host, NULLIF(time, '') AS time_txt, NULLIF(time_bucket, '') AS time_bucket,
            NULLIF(method, '') AS method, NULLIF(url, '') AS url, NULLIF(response, '') AS response,
            NULLIF(bytes, '') AS bytes_txt,
            NULLIF(referer, '') AS referer, NULLIF(useragent, '') AS useragent, NULLIF(latency, '') AS latency_txt
        FROM log_extract
    )
)
