-- uses: current_bookings, current_events
SELECT booking_id, source, count(*) AS views,
       first(media_id ORDER BY received_at DESC, media_id) AS media_id,
       max(received_at) AS viewed_at
FROM current_bookings b
JOIN current_events e ON lower(trim(e.email, ' ')) = b.email
    AND received_at BETWEEN booked_at - INTERVAL 168 HOUR AND booked_at
GROUP BY booking_id, source
