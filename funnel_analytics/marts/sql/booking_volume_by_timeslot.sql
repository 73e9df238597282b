SELECT hour(booked_at) AS hour_of_day, isodow(booked_at) AS day_of_week,
       count(booking_id) AS bookings
FROM bookings
GROUP BY ALL
