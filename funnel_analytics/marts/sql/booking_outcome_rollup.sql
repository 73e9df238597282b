-- uses: current_bookings
SELECT ['source_month', 'source', 'month', 'total'][grouping(source, month) + 1] AS level,
       source, month, count(*) AS bookings, count(DISTINCT email) AS invitees,
       count(*) FILTER (status = 'canceled') AS canceled,
       count(*) FILTER (rescheduled) AS rescheduled, canceled / count(*) AS cancel_rate
FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month FROM current_bookings)
GROUP BY CUBE (source, month)
HAVING count(*) > 0
