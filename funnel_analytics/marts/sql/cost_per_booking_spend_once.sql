-- uses: spend_booking_pairs
SELECT channel, sum(spend_share) AS total_spend, count(DISTINCT booking_id) AS bookings,
       total_spend / nullif(bookings, 0) AS cost_per_booking,
       coalesce(sum(spend) FILTER (NOT has_booking), 0) AS idle_spend
FROM spend_booking_pairs
WHERE has_spend
GROUP BY channel
