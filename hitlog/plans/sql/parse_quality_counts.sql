-- How many records have each kind of payload defect.
WITH recs AS (
    SELECT txt, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object
    FROM (SELECT TRY(decode(value)) AS txt FROM log_messages)
), fields AS (
    SELECT is_object,
        CASE WHEN is_object THEN json_extract_string(txt, '$.time') END AS time_txt,
        CASE WHEN is_object THEN json_extract_string(txt, '$.bytes') END AS bytes_txt,
        CASE WHEN is_object THEN json_type(txt, '$.latency') END AS latency_type,
        CASE WHEN is_object THEN json_extract_string(txt, '$.latency') END AS latency_txt,
        CASE WHEN is_object THEN json_extract_string(txt, '$.response') END AS response_txt
    FROM recs
), flags AS (
    SELECT NOT is_object AS not_object,
        is_object AND (CASE WHEN regexp_full_match(time_txt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?')
                            THEN TRY_CAST(CASE WHEN regexp_matches(time_txt, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN time_txt
                                               ELSE time_txt || '+00:00' END AS TIMESTAMPTZ) END) IS NULL AS no_time,
        is_object AND bytes_txt IS NOT NULL
            AND TRY_CAST(regexp_extract(bytes_txt, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) IS NULL AS bad_bytes,
        is_object AND latency_type IS NOT NULL AND latency_type <> 'NULL'
            AND (latency_type NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT') OR TRY_CAST(latency_txt AS DOUBLE) IS NULL) AS bad_latency,
        is_object AND TRY_CAST(regexp_extract(response_txt, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) IS NULL AS bad_response
    FROM fields
)
SELECT 'not_object' AS problem, count(*) FILTER (WHERE not_object) AS messages FROM flags
UNION ALL SELECT 'no_time', count(*) FILTER (WHERE no_time) FROM flags
UNION ALL SELECT 'bad_bytes', count(*) FILTER (WHERE bad_bytes) FROM flags
UNION ALL SELECT 'bad_latency', count(*) FILTER (WHERE bad_latency) FROM flags
UNION ALL SELECT 'bad_response', count(*) FILTER (WHERE bad_response) FROM flags
