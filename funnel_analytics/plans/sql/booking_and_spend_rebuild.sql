-- uses: raw_folder_scan, booking_transform, spend_transform
SELECT table_name, count(source_file) AS files_found,
       count(*) FILTER (verdict <> 'ok') AS files_skipped, rows_written,
       CASE WHEN rows_written > 0 THEN 'replaced' ELSE 'kept' END AS action
FROM (SELECT 'bookings' AS table_name, 'booking' AS kind, count(*) AS rows_written
      FROM booking_transform
      UNION ALL
      SELECT 'spend', 'spend', count(*) FROM spend_transform)
LEFT JOIN raw_folder_scan USING (kind)
GROUP BY table_name, rows_written
