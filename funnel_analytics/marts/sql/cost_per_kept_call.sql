-- uses: spend_transform, current_bookings
WITH months AS (
    SELECT channel, date_trunc('month', date)::DATE AS month, sum(spend) AS total_spend
    FROM spend_transform
    WHERE channel IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT m.channel, month, total_spend, count(booking_id) AS bookings,
       count(booking_id) FILTER (status IS DISTINCT FROM 'canceled') AS kept_calls,
       total_spend / nullif(bookings, 0) AS cost_per_booking,
       total_spend / nullif(kept_calls, 0) AS cost_per_kept_call
FROM months m
LEFT JOIN current_bookings b ON b.channel = m.channel AND date_trunc('month', booking_date) = month
GROUP BY m.channel, month, total_spend
