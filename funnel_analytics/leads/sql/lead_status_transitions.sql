-- uses: lead_status_history
SELECT status_label, next_status, count(*) AS periods,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 / 3600) AS mean_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY status_label) AS share
FROM (SELECT *, lead(status_label) OVER (PARTITION BY lead_id ORDER BY version) AS next_status
      FROM lead_status_history)
GROUP BY status_label, next_status
