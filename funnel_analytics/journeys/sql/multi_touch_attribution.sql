-- uses: current_bookings
SELECT source, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = total) AS last_touch,
       sum(1 / total) AS even_credit, count(DISTINCT email) AS invitees
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY booked_at, booking_id) AS place,
             count(*) OVER (PARTITION BY email) AS total
      FROM current_bookings
      WHERE email IS NOT NULL AND booked_at IS NOT NULL)
GROUP BY source
