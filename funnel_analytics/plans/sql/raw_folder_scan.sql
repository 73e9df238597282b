-- uses: booking_documents, video_documents
WITH reports AS (
    SELECT source_file, CASE WHEN json_valid(body) THEN body END AS doc FROM spend_files
), judged AS (
    SELECT 'booking_files' AS origin, f.source_file, 'booking' AS kind, verdict, 1 AS records
    FROM booking_files f
    LEFT JOIN booking_documents d ON d.source_file = f.source_file AND d.delivery_id IS NULL
    UNION ALL
    SELECT 'spend_files', source_file, 'spend',
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                THEN 'ok' ELSE 'wrong_shape' END,
           json_array_length(doc)
    FROM reports
    UNION ALL
    SELECT 'video_files', source_file, kind, verdict, len(items) FROM video_documents
), named AS (
    SELECT *, ends_with(source_file, '.json') AS is_json FROM judged
)
SELECT origin, source_file, if(is_json, kind, 'other') AS kind,
       nullif(regexp_extract(source_file, 'media_id=([^/]*)/', 1), '') AS media_id,
       try_cast(regexp_extract(source_file, '(?:^|/)dt=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS dt,
       if(is_json, verdict, 'ignored') AS verdict,
       CASE WHEN is_json AND verdict = 'ok' THEN records::INT END AS records
FROM named
