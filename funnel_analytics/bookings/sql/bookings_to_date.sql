-- uses: landed_bookings
SELECT booking_id, channel, booking_date
FROM (
    SELECT *, true AS is_new FROM landed_bookings
    UNION ALL
    SELECT booking_id, channel, booked_at::DATE, source_file, false FROM bookings
)
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC, is_new DESC) = 1
