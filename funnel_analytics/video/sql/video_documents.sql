WITH named AS (
    SELECT source_file, string_split(source_file, '/')[-1] AS file_name,
           nullif(regexp_extract(source_file, 'media_id=([^/]*)/', 1), '') AS media_id,
           try_cast(regexp_extract(source_file, '(?:^|/)dt=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS dt,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END AS items
    FROM video_files
)
SELECT *,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'other'
            WHEN starts_with(file_name, 'metadata') THEN 'metadata'
            WHEN starts_with(file_name, 'engagement') THEN 'engagement'
            WHEN starts_with(file_name, 'events_') THEN 'events'
            ELSE 'other' END AS kind,
       CASE WHEN kind = 'other' THEN 'ignored'
            WHEN doc IS NULL THEN 'not_json'
            WHEN list_bool_or([json_type(i) IS DISTINCT FROM 'OBJECT' FOR i IN items])
                 OR (kind, json_type(doc)) IN (('metadata', 'ARRAY'), ('events', 'OBJECT'))
            THEN 'wrong_shape'
            ELSE 'ok' END AS verdict
FROM named
