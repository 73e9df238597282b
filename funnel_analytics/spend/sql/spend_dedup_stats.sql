-- uses: spend_records, spend_transform
SELECT (SELECT count(*) FROM spend_records) AS rows_before,
       (SELECT count(*) FROM spend_transform) AS rows_after,
       (SELECT count(*) FROM spend_records) - (SELECT count(*) FROM spend_transform)
           AS rows_removed,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT count(*) AS copies
      FROM spend_records
      WHERE channel IS NOT NULL AND date IS NOT NULL
      GROUP BY channel, date)
