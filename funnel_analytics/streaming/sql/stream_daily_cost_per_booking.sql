-- uses: booking_documents, spend_transform
SELECT d.*, spend, spend / bookings AS cost_per_booking
FROM (SELECT booked_at::DATE AS booking_date, ifnull(channel, 'organic_unknown') AS source,
             count(DISTINCT booking_id) AS bookings
      FROM booking_documents
      WHERE delivery_id IS NOT NULL AND verdict = 'ok'
        AND booking_id IS NOT NULL AND booked_at IS NOT NULL
      GROUP BY ALL) d
LEFT JOIN spend_transform ON channel = source AND date = booking_date
