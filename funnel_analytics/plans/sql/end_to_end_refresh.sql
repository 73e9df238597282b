-- uses: landed_bookings, spend_transform, lead_enrichment
WITH all_bookings AS (
    SELECT booking_id, channel, booking_date AS date FROM landed_bookings
), all_leads AS (
    SELECT date_created FROM leads UNION ALL SELECT date_created FROM lead_enrichment
), costs AS (
    SELECT channel, sum(spend) / nullif(count(DISTINCT booking_id), 0) AS cost_per_booking
    FROM spend_transform LEFT JOIN all_bookings USING (channel, date)
    GROUP BY channel
), days AS (
    SELECT ifnull(channel, 'organic_unknown') AS channel, date AS booking_date,
           count(booking_id) AS bookings
    FROM all_bookings
    GROUP BY ALL
)
SELECT channel, booking_date, bookings,
       (SELECT count(*) FROM all_leads WHERE date_created[:10] = booking_date::VARCHAR)
           AS leads_created,
       cost_per_booking
FROM days LEFT JOIN costs USING (channel)
