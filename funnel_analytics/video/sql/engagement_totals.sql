-- uses: media_engagement_transform
SELECT media_id, source_file, pos,
       coalesce(max(number_value) FILTER (field = 'stats.play_count'),
                max(number_value) FILTER (field = 'play_count')) AS play_count,
       coalesce(max(number_value) FILTER (field = 'stats.engagement'),
                max(number_value) FILTER (field = 'engagement')) AS engagement
FROM media_engagement_transform
GROUP BY media_id, source_file, pos
