-- uses: lead_message_outcomes
SELECT time_bucket(INTERVAL 5 MINUTE, finished_at) AS period_start,
       count(*) FILTER (outcome = 'dead_letter') AS dead_letters,
       count(DISTINCT lead_id) FILTER (outcome = 'dead_letter') AS leads, count(*) AS messages
FROM lead_message_outcomes
GROUP BY period_start
HAVING dead_letters > 0
