-- uses: media_metadata_transform, video_documents
WITH daily AS (
    SELECT m.media_id, dt, name, type, duration, status
    FROM media_metadata_transform m JOIN video_documents USING (source_file)
    WHERE m.media_id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.media_id, dt ORDER BY source_file DESC) = 1
), marked AS (
    SELECT *, (name, type, duration, status) IS DISTINCT FROM
              lag((name, type, duration, status)) OVER (PARTITION BY media_id ORDER BY dt) AS opens
    FROM daily
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY media_id ORDER BY dt)::INT AS version FROM marked
)
SELECT media_id, version, name, type, duration, status, min(dt) AS valid_from,
       lead(min(dt)) OVER (PARTITION BY media_id ORDER BY version) AS valid_to,
       count(*) AS snapshots
FROM numbered
GROUP BY media_id, version, name, type, duration, status
