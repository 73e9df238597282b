SELECT *, coalesce(channel, 'organic_unknown') AS source, booked_at::DATE AS booking_date,
       nullif(lower(trim(invitee_email, ' ')), '') AS email
FROM bookings
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC) = 1
