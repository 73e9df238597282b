-- uses: video_records
WITH timed AS (
    SELECT *,
           [try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                     AS TIMESTAMPTZ)
            FOR t IN [record ->> 'created', record ->> 'updated']] AS times
    FROM video_records
    WHERE kind = 'metadata'
)
SELECT media_id, coalesce(nullif(record ->> 'hashedId', ''), record ->> 'hashed_id') AS hashed_id,
       record ->> 'name' AS name, record ->> 'type' AS type,
       try_cast(record ->> 'duration' AS DOUBLE) AS duration, times[1] AS created,
       times[2] AS updated, record ->> 'status' AS status, source_file
FROM timed
