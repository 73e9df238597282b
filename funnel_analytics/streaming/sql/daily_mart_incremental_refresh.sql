-- uses: booking_transform
WITH all_bookings AS (
    SELECT *, false AS added FROM bookings
    UNION ALL BY NAME
    SELECT *, true AS added FROM booking_transform ANTI JOIN bookings USING (source_file)
)
SELECT *, sum(bookings) OVER (PARTITION BY source ORDER BY booking_date NULLS LAST)::BIGINT
              AS cumulative_bookings
FROM (SELECT booked_at::DATE AS booking_date, ifnull(channel, 'organic_unknown') AS source,
             count(booking_id) AS bookings, count(booking_id) FILTER (added) AS added_bookings
      FROM all_bookings
      GROUP BY ALL)
