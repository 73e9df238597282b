-- uses: spend_transform, dated_leads, current_bookings
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT date FROM spend_transform
          UNION SELECT lead_date FROM dated_leads
          UNION SELECT booking_date FROM current_bookings)
), days AS (
    SELECT day,
           (SELECT coalesce(sum(spend), 0) FROM spend_transform WHERE date = day) AS spend,
           (SELECT count(*) FROM dated_leads WHERE lead_date = day) AS leads,
           (SELECT count(*) FROM current_bookings WHERE booking_date = day) AS bookings,
           (SELECT count(channel) FROM current_bookings WHERE booking_date = day) AS paid_bookings
    FROM calendar
)
SELECT *, spend / nullif(leads, 0) AS cost_per_lead,
       spend / nullif(paid_bookings, 0) AS cost_per_paid_booking
FROM days
