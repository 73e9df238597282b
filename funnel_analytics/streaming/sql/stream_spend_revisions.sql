-- uses: spend_records
SELECT channel, date, spend, source_file, first(spend) OVER reports AS first_spend,
       spend IS DISTINCT FROM first_spend AS revised, count(*) OVER reports AS records
FROM spend_records
WINDOW reports AS (PARTITION BY channel, date ORDER BY source_file, pos)
QUALIFY lead(source_file) OVER reports IS NULL
