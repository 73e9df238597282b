-- uses: current_events
WITH marked AS (
    SELECT *, row_number() OVER visit AS place,
           coalesce(received_at >= lag(received_at) OVER visit + INTERVAL 30 MINUTE, true) AS opens
    FROM current_events
    WHERE visitor_key IS NOT NULL AND received_at IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_key ORDER BY received_at, media_id, event_key)
)
SELECT visitor_key, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS views, count(DISTINCT media_id) AS media,
       arg_min(media_id, place) AS entry_media_id, arg_max(media_id, place) AS exit_media_id,
       bool_or(clicked) AS clicked
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_key ORDER BY place) AS session
      FROM marked)
GROUP BY visitor_key, session
