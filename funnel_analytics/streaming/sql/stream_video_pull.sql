-- uses: replayed_listings
SELECT media_id, pulled_at, event_key, received_at, visitor_key,
       greatest(cursor_before, max(received_at) OVER (PARTITION BY media_id, pulled_at))
           AS cursor_after
FROM replayed_listings
WHERE landed
