-- uses: booking_transform
SELECT booking_id, channel, booked_at, status, rescheduled, source_file,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY booking_id) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS change,
       count(*) OVER (PARTITION BY booking_id) AS versions
FROM (SELECT *, false AS is_new FROM bookings
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM booking_transform)
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC, is_new DESC) = 1
