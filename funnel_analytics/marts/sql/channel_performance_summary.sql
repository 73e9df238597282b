-- uses: daily_calls_booked_by_source, dated_leads
SELECT source AS channel, booking_date, bookings,
       (SELECT count(*) FROM dated_leads WHERE lead_date = booking_date) AS leads_created
FROM daily_calls_booked_by_source
