-- uses: daily_calls_booked_by_source
SELECT *, sum(bookings) OVER (PARTITION BY source ORDER BY booking_date NULLS LAST)::BIGINT
              AS cumulative_bookings
FROM daily_calls_booked_by_source
