-- uses: current_bookings
WITH counts AS (
    SELECT date_trunc('month', booking_date)::DATE AS month, source, campaign_raw AS campaign,
           count(*) AS bookings
    FROM current_bookings
    WHERE booked_at IS NOT NULL AND campaign_raw <> ''
    GROUP BY ALL
)
SELECT c.month, c.source,
       row_number() OVER (PARTITION BY c.month, c.source ORDER BY c.bookings DESC, c.campaign)::INT
           AS place,
       c.campaign, c.bookings,
       c.bookings / sum(c.bookings) OVER (PARTITION BY c.month, c.source) AS share,
       coalesce(p.bookings, 0) AS previous_bookings
FROM counts c
LEFT JOIN counts p
    ON p.source = c.source AND p.campaign = c.campaign AND p.month + INTERVAL 1 MONTH = c.month
QUALIFY place <= 10
