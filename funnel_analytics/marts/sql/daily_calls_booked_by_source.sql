SELECT booked_at::DATE AS booking_date, ifnull(channel, 'organic_unknown') AS source,
       count(booking_id) AS bookings
FROM bookings
GROUP BY ALL
