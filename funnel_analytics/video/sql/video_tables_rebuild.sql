-- uses: video_documents
SELECT table_name, count(source_file) AS files_found,
       count(*) FILTER (verdict <> 'ok') AS files_skipped,
       coalesce(sum(len(items)) FILTER (verdict = 'ok'), 0)::BIGINT AS rows_written,
       count(DISTINCT media_id) FILTER (verdict = 'ok' AND len(items) > 0) AS media,
       CASE WHEN rows_written > 0 THEN 'replaced' ELSE 'kept' END AS action
FROM (VALUES ('media_metadata', 'metadata'), ('media_engagement', 'engagement'),
             ('video_events', 'events')) AS tables (table_name, kind)
LEFT JOIN video_documents USING (kind)
GROUP BY table_name
