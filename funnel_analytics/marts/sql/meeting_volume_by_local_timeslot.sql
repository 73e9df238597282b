-- uses: current_bookings
WITH local AS (
    SELECT source, z.name IS NOT NULL AS zone_known,
           timezone(coalesce(z.name, 'UTC'), meeting_start_time) AS clock
    FROM current_bookings b
    LEFT JOIN pg_timezone_names() z ON z.name = b.timezone
    WHERE meeting_start_time IS NOT NULL
)
SELECT source, zone_known, hour(clock) AS hour_of_day, isodow(clock) AS day_of_week,
       count(*) AS meetings
FROM local
GROUP BY ALL
