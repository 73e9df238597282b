WITH polls AS (
    SELECT *, polled_at::DATE - 1 AS day, 'spend_data_' || day || '.json' AS name,
           CASE WHEN json_valid(manifest) THEN manifest END AS doc,
           coalesce(name IN list_concat(doc ->> '$[*]', doc ->> '$.files[*]'), false) AS listed
    FROM spend_polls
), judged AS (
    SELECT poll_id, day, source_file, body,
           CASE WHEN bool_or(listed AND source_file IS NOT NULL) OVER earlier
               THEN 'already_ingested'
                WHEN NOT listed THEN 'not_yet_available'
                WHEN source_file IS NULL THEN 'error'
                ELSE 'ingested' END AS status
    FROM polls
    LEFT JOIN spend_files ON source_file = 'raw/calendly_spend/dt=' || day || '/' || name
    WINDOW earlier AS (PARTITION BY day ORDER BY polled_at, poll_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT poll_id, day, status, CASE WHEN status = 'ingested' THEN source_file END AS source_file,
       CASE WHEN status = 'ingested' THEN strlen(body) END AS body_bytes
FROM judged
