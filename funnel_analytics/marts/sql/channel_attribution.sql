-- uses: spend_booking_pairs
SELECT ifnull(channel, 'organic_unknown') AS source, campaign_raw AS campaign,
       count(booking_id) AS bookings, ifnull(sum(spend), 0) AS total_spend,
       total_spend / nullif(bookings, 0) AS cost_per_booking
FROM spend_booking_pairs
WHERE has_booking
GROUP BY source, campaign
