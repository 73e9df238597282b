SELECT *, total_meetings / nullif(distinct_weeks, 0) AS meetings_per_week
FROM (SELECT employee_email, employee_name, count(booking_id) AS total_meetings,
             count(DISTINCT weekofyear(booked_at)) AS distinct_weeks
      FROM bookings
      GROUP BY ALL)
WHERE employee_email IS NOT NULL
