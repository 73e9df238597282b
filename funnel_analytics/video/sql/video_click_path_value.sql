-- uses: current_events
WITH RECURSIVE followed AS (
    SELECT media_id, clicked,
           CASE WHEN lead(received_at) OVER visit < received_at + INTERVAL 30 MINUTE
                THEN lead(media_id) OVER visit END AS next_media_id
    FROM current_events
    WHERE visitor_key IS NOT NULL AND received_at IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_key ORDER BY received_at, media_id, event_key)
), steps AS (
    SELECT 1 AS step, media_id, count(*) AS views, avg(clicked::INT) AS value
    FROM followed
    GROUP BY media_id
    UNION ALL
    SELECT step + 1, f.media_id, count(*),
           avg(CASE WHEN clicked THEN 1 WHEN next_media_id IS NULL THEN 0 ELSE s.value END)
    FROM followed f JOIN steps s ON s.media_id = coalesce(f.next_media_id, f.media_id)
    WHERE step < 10
    GROUP BY step, f.media_id
)
SELECT media_id, views, arg_min(value, step) AS direct_value, arg_max(value, step) AS path_value
FROM steps
GROUP BY media_id, views
