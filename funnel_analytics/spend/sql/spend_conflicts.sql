-- uses: spend_records
SELECT channel, date, count(DISTINCT spend) AS amounts, count(*) AS records,
       min(spend) AS min_spend, max(spend) AS max_spend
FROM spend_records
WHERE channel IS NOT NULL AND date IS NOT NULL AND spend IS NOT NULL
GROUP BY channel, date
HAVING amounts > 1
