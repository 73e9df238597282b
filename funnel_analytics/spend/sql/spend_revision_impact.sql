-- uses: spend_records
WITH days AS (
    SELECT channel, date, first(spend ORDER BY source_file, pos) AS first_amount,
           last(spend ORDER BY source_file, pos) FILTER (spend IS NOT NULL) AS last_amount,
           last(spend IS NULL ORDER BY source_file, pos) AS unreadable
    FROM spend_records
    WHERE channel IS NOT NULL AND date IS NOT NULL
    GROUP BY channel, date
)
SELECT channel, date_trunc('month', date)::DATE AS month,
       count(*) FILTER (first_amount IS DISTINCT FROM last_amount) AS revised_days,
       count(*) FILTER (unreadable) AS unreadable_days,
       sum(ifnull(first_amount, 0)) AS first_spend, sum(ifnull(last_amount, 0)) AS latest_spend,
       sum(ifnull(last_amount, 0) - ifnull(first_amount, 0)) AS difference
FROM days
GROUP BY channel, month
