-- uses: current_bookings
WITH weeks AS (
    SELECT employee_email, date_trunc('week', meeting_start_time)::DATE AS monday, count(*) AS n
    FROM current_bookings
    WHERE employee_email IS NOT NULL AND meeting_start_time IS NOT NULL
      AND status IS DISTINCT FROM 'canceled'
    GROUP BY ALL
)
SELECT employee_email, sum(n)::BIGINT AS total_meetings, count(*) AS active_weeks,
       avg(n) AS meetings_per_week, first(monday ORDER BY n DESC, monday) AS busiest_week,
       max(n) AS busiest_week_meetings
FROM weeks
GROUP BY employee_email
