-- uses: replayed_listings
SELECT media_id, event_key, pulled_at, received_at,
       CASE WHEN failed THEN 'failed_pull' WHEN is_new THEN 'over_limit'
            WHEN received_at <= cursor_at THEN 'before_start' ELSE 'late' END AS reason
FROM replayed_listings
WHERE event_key IS NOT NULL
QUALIFY NOT bool_or(landed) OVER (PARTITION BY media_id, event_key)
    AND row_number() OVER (PARTITION BY media_id, event_key ORDER BY failed, pulled_at) = 1
