-- uses: spend_records
SELECT date, channel, spend, source_file
FROM spend_records
QUALIFY row_number() OVER (PARTITION BY channel, date ORDER BY source_file, pos) = 1
