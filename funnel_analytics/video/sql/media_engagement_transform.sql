-- uses: video_fields
WITH RECURSIVE nested AS (
    SELECT source_file, pos, media_id, field, value
    FROM video_fields
    WHERE kind = 'engagement' AND field NOT IN ('media_id', 'source_file')
    UNION ALL
    SELECT source_file, pos, media_id, field || '.' || key, json_extract(value, '/' || key)
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nested)
)
SELECT source_file, pos, field, media_id,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
           AS number_value,
       CASE WHEN json_type(value) IN ('VARCHAR', 'BOOLEAN') THEN value ->> '$' END AS text_value,
       CASE WHEN json_type(value) = 'ARRAY' THEN value::VARCHAR END AS json_value
FROM nested
WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
