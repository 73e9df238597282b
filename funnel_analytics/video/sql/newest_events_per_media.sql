-- uses: current_events
SELECT media_id, event_key,
       row_number() OVER (PARTITION BY media_id ORDER BY received_at DESC NULLS LAST,
           event_key)::INT
           AS recency_rank,
       received_at, visitor_key, percent_viewed
FROM current_events
QUALIFY recency_rank <= 1000
