WITH reports AS (
    SELECT source_file, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items
    FROM spend_files
    WHERE ends_with(source_file, '.json')
), items AS (
    SELECT source_file, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM reports
    WHERE list_bool_and([json_type(i) = 'OBJECT' FOR i IN items])
)
SELECT try_cast(regexp_extract(item ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       item ->> 'channel' AS channel,
       try_cast(regexp_extract(item ->> 'spend', '^[-+0-9.eE]+$') AS DOUBLE) AS spend,
       source_file, pos
FROM items
