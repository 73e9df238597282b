-- uses: accepted_requests
WITH copies AS (
    SELECT provider, dt, received_at, row_number() OVER same_body > 1 AS resend,
           first(received_at) OVER same_body AS original_at
    FROM accepted_requests
    WINDOW same_body AS (PARTITION BY provider, body ORDER BY received_at, delivery_id)
)
SELECT provider, dt, count(*) AS accepted, count(*) FILTER (resend) AS resends,
       count(*) FILTER (original_at::DATE < dt) AS cross_day_resends,
       max((epoch_us(received_at) - epoch_us(original_at)) // 1000000) FILTER (resend)
           AS max_delay_seconds
FROM copies
GROUP BY provider, dt
