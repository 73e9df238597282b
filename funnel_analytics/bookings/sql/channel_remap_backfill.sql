SELECT source_file, booking_id, booked_at::DATE AS booking_date, b.channel AS old_channel,
       m.channel AS new_channel
FROM bookings b
JOIN channel_map m USING (event_type_id)
WHERE b.channel IS DISTINCT FROM m.channel
