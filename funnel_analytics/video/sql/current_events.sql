SELECT *, coalesce(conversion_data.clicked, false) AS clicked
FROM video_feed
WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY media_id, event_key ORDER BY pulled_at DESC) = 1
