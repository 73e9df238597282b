SELECT m.event_type_id, m.channel, count(booking_id) AS bookings, max(booked_at) AS last_booked_at
FROM channel_map m
LEFT JOIN bookings b USING (event_type_id)
GROUP BY ALL
