-- uses: video_documents
SELECT kind, source_file, media_id, dt, (generate_subscripts(items, 1) - 1)::INT AS pos,
       unnest(items) AS record
FROM video_documents
WHERE verdict = 'ok'
