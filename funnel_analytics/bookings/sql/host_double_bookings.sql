-- uses: current_bookings
WITH meetings AS (
    SELECT * FROM current_bookings
    WHERE status IS DISTINCT FROM 'canceled' AND meeting_end_time > meeting_start_time
)
SELECT a.booking_id, a.employee_email, a.meeting_start_time, a.meeting_end_time,
       count(*) AS overlapping_meetings
FROM meetings a
JOIN meetings b ON a.employee_email = b.employee_email AND a.booking_id <> b.booking_id
    AND a.meeting_start_time < b.meeting_end_time AND b.meeting_start_time < a.meeting_end_time
GROUP BY ALL
