-- uses: spend_transform
-- Spend rows and booking rows of one channel and day side by side; either may stand alone.
SELECT coalesce(s.channel, b.channel) AS channel, s.date, s.spend, b.booking_id, b.campaign_raw,
       s.source_file IS NOT NULL AS has_spend, b.source_file IS NOT NULL AS has_booking,
       s.spend / count(*) OVER (PARTITION BY s.channel, s.date, s.source_file) AS spend_share
FROM spend_transform s
FULL JOIN bookings b ON b.channel = s.channel AND b.booked_at::DATE = s.date
