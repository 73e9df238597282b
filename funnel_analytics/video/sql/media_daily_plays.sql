-- uses: engagement_totals, video_documents
WITH daily AS (
    SELECT DISTINCT ON (t.media_id, dt) t.media_id, dt, floor(play_count)::BIGINT AS play_count
    FROM engagement_totals t JOIN video_documents USING (source_file)
    WHERE t.media_id IS NOT NULL AND dt IS NOT NULL AND play_count IS NOT NULL
    ORDER BY source_file DESC, pos
), compared AS (
    SELECT *, (dt - lag(dt) OVER days)::INT AS days_covered,
           play_count - lag(play_count) OVER days AS gain
    FROM daily
    WINDOW days AS (PARTITION BY media_id ORDER BY dt)
)
SELECT * EXCLUDE (gain), CASE WHEN gain >= 0 THEN gain END AS plays,
       coalesce(gain < 0, false) AS recounted
FROM compared
