-- uses: video_fields
SELECT kind, field,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(value_type) END AS json_type,
       count(*) AS records, count(*) FILTER (value::VARCHAR IN ('""', '[]', '{}')) AS empty_values,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM video_fields
GROUP BY ALL
