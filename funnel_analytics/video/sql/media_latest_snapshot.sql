-- uses: media_metadata_transform, engagement_totals, video_events_transform
SELECT media_id, name, duration, play_count, engagement, coalesce(events, 0) AS events,
       coalesce(visitors, 0) AS visitors
FROM (SELECT DISTINCT ON (media_id) * FROM media_metadata_transform ORDER BY source_file DESC)
FULL JOIN (SELECT DISTINCT ON (media_id) * FROM engagement_totals ORDER BY source_file DESC, pos)
    USING (media_id)
FULL JOIN (SELECT media_id, count(DISTINCT event_key) AS events,
                  count(DISTINCT visitor_key) AS visitors
           FROM video_events_transform
           GROUP BY media_id) USING (media_id)
WHERE media_id IS NOT NULL
