-- uses: spend_booking_pairs
SELECT channel, sum(spend) AS total_spend, count(DISTINCT booking_id) AS bookings,
       total_spend / nullif(bookings, 0) AS cost_per_booking
FROM spend_booking_pairs
WHERE has_spend
GROUP BY channel
