WITH instants AS (
    SELECT visitor_key, received_at, count(DISTINCT (media_id, event_key)) AS views,
           coalesce(received_at >= lag(received_at)
               OVER (PARTITION BY visitor_key ORDER BY received_at)
                                   + INTERVAL 30 MINUTE, true) AS opens
    FROM video_feed
    WHERE visitor_key IS NOT NULL AND event_key IS NOT NULL AND received_at IS NOT NULL
    GROUP BY visitor_key, received_at
)
SELECT visitor_key, min(received_at) AS session_start, max(received_at) AS session_end,
       sum(views)::BIGINT AS views
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_key ORDER BY received_at) AS session
      FROM instants)
GROUP BY visitor_key, session
