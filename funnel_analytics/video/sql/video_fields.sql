-- uses: video_records
SELECT *, json_extract(record, '/' || field) AS value, json_type(record, '/' || field) AS value_type
FROM (SELECT *, unnest(json_keys(record)) AS field FROM video_records)
