-- uses: raw_folder_scan, spend_records
WITH reports AS (
    SELECT * FROM raw_folder_scan WHERE kind = 'spend'
), gaps AS (
    SELECT day, CASE WHEN count(source_file) = 0 THEN 'missing'
                     WHEN count(records) = 0 THEN 'unreadable'
                     WHEN max(records) = 0 THEN 'empty' END AS problem
    FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day
          FROM reports)
    LEFT JOIN reports ON dt = day
    GROUP BY day
)
SELECT day, problem, min(dt) AS covered_on, (min(dt) - day)::INT AS delay_days
FROM gaps
LEFT JOIN (SELECT date, dt FROM spend_records JOIN reports USING (source_file)) ON date = day
WHERE problem IS NOT NULL
GROUP BY day, problem
