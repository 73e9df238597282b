SELECT media_id, date_trunc('hour', received_at) AS hour_start, count(DISTINCT event_key) AS views,
       count(DISTINCT event_key) FILTER (conversion_data.clicked) AS clicks
FROM video_feed
WHERE event_key IS NOT NULL AND received_at IS NOT NULL
GROUP BY ALL
