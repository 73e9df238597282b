-- uses: replayed_listings
SELECT media_id, count(DISTINCT pulled_at) AS pulls,
       count(DISTINCT pulled_at) FILTER (failed) AS failed_pulls,
       count(*) FILTER (landed) AS new_event_count,
       greatest(t.cursor_at, max(received_at) FILTER (landed)) AS cursor_at
FROM tracked_media t LEFT JOIN replayed_listings USING (media_id)
GROUP BY media_id, t.cursor_at
