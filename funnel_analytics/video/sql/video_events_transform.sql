-- uses: video_records
SELECT source_file, pos, media_id, record ->> 'event_key' AS event_key,
       record ->> 'visitor_key' AS visitor_key,
       try_cast(regexp_extract(record ->> 'received_at',
                               '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                AS TIMESTAMPTZ) AS received_at,
       try_cast(record ->> 'percent_viewed' AS DOUBLE) AS percent_viewed,
       nullif((record -> 'conversion_data')::VARCHAR, 'null') AS conversion_data,
       nullif((record -> 'tags')::VARCHAR, 'null') AS tags,
       coalesce(array_to_string(list_sort(
           [k FOR k IN json_keys(record)
            IF json_type(record, '/' || k) <> 'NULL'
               AND k NOT IN ('media_id', 'event_key', 'visitor_key', 'received_at',
                   'percent_viewed',
                             'conversion_data', 'tags')]), ','), '') AS other_fields
FROM video_records
WHERE kind = 'events'
