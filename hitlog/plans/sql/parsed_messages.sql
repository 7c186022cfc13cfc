-- Fragment: every topic record parsed by the wire rules (used as a CTE).
parsed_messages AS (
    SELECT
        "partition", "offset", "timestamp", host, time,
        strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d-%H-%M') AS time_bucket,
        method, url, response, bytes, referer, useragent, latency,
        CASE WHEN time IS NULL THEN txt END AS raw
    FROM (
        SELECT
            *,
            CASE WHEN regexp_full_match(time_txt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(time_txt, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN time_txt
                                    ELSE time_txt || '+00:00' END AS TIMESTAMPTZ) END AS time
        FROM (
            SELECT
                "partition", "offset", "timestamp", txt,
                CASE WHEN is_object THEN json_extract_string(txt, '$.host') END AS host,
                CASE WHEN is_object THEN json_extract_string(txt, '$.time') END AS time_txt,
                CASE WHEN is_object THEN json_extract_string(txt, '$.method') END AS method,
                CASE WHEN is_object THEN json_extract_string(txt, '$.url') END AS url,
                CASE WHEN is_object THEN json_extract_string(txt, '$.response') END AS response,
                CASE WHEN is_object THEN TRY_CAST(regexp_extract(json_extract_string(txt, '$.bytes'), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END AS bytes,
                CASE WHEN is_object THEN coalesce(json_extract_string(txt, '$.referer'), json_extract_string(txt, '$.referrer')) END AS referer,
                CASE WHEN is_object THEN json_extract_string(txt, '$.useragent') END AS useragent,
                CASE WHEN is_object AND json_type(txt, '$.latency') IN ('UBIGINT', 'BIGINT')
                     THEN TRY_CAST(json_extract(txt, '$.latency') AS INTEGER) END AS latency
            FROM (
                SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
                FROM (SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS txt FROM log_messages)
            )
        )
    )
)
