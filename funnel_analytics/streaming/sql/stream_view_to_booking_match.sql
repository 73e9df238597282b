SELECT DISTINCT booking_id, booked_at, media_id, event_key, received_at AS viewed_at,
       (epoch_us(booked_at) - epoch_us(received_at)) // 1000000 AS seconds_to_book
FROM video_feed
JOIN bookings ON nullif(lower(trim(email, ' ')), '') = lower(trim(invitee_email, ' '))
    AND booked_at BETWEEN received_at AND received_at + INTERVAL 24 HOUR
WHERE event_key IS NOT NULL AND booking_id IS NOT NULL
