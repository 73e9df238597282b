-- uses: dated_leads, latest_owners, current_bookings
SELECT lead_id, lead_date, o.funnel, booking_id, source,
       (booking_date - lead_date)::INT AS days_to_book
FROM dated_leads
LEFT JOIN latest_owners o USING (lead_id)
LEFT JOIN current_bookings b
    ON b.email = lower(trim(o.lead_email, ' '))
        AND booking_date BETWEEN lead_date AND lead_date + 30
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY booked_at, booking_id) = 1
