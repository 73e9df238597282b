-- uses: replayed_listings
WITH pulls AS (
    SELECT media_id, pulled_at, failed, count(*) FILTER (is_new AND NOT failed) AS new_events
    FROM replayed_listings
    GROUP BY ALL
)
SELECT media_id, count(pulled_at) AS pulls, count(*) FILTER (cursor_at > pulled_at) AS blind_pulls,
       count(*) FILTER (new_events > 1000) AS oversize_pulls, max(pulled_at) AS last_pull_at,
       max(pulled_at) FILTER (NOT failed) AS last_success_at,
       CASE WHEN last_pull_at IS NULL THEN 'never_listed'
            WHEN arg_max(failed, pulled_at) THEN 'failing'
            WHEN max(cursor_at) > last_pull_at THEN 'cursor_ahead'
            WHEN oversize_pulls > 0 THEN 'overflowing'
            ELSE 'healthy' END AS state
FROM tracked_media LEFT JOIN pulls USING (media_id)
GROUP BY media_id
