-- uses: channel_attribution, spend_records
WITH mart AS (
    SELECT source, sum(bookings)::BIGINT AS mart_bookings FROM channel_attribution GROUP BY source
), base AS (
    SELECT ifnull(b.channel, 'organic_unknown') AS source,
           count(DISTINCT b.source_file) FILTER (booking_id IS NOT NULL) AS base_bookings,
           count(booking_id) AS undeduplicated_bookings
    FROM bookings b
    LEFT JOIN spend_records s ON s.channel = b.channel AND s.date = b.booked_at::DATE
    GROUP BY source
)
SELECT source, mart_bookings, base_bookings, mart_bookings - base_bookings AS difference,
       undeduplicated_bookings
FROM mart FULL JOIN base USING (source)
