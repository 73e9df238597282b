WITH pages AS (
    SELECT event_type_id, count(DISTINCT booking_id) AS bookings,
           min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
    FROM bookings
    WHERE event_type_id IS NOT NULL AND event_type_id NOT IN (SELECT event_type_id FROM channel_map)
    GROUP BY event_type_id
), names AS (
    SELECT event_type_id, meeting_name
    FROM bookings
    WHERE meeting_name IS NOT NULL
    GROUP BY event_type_id, meeting_name
    QUALIFY row_number() OVER (PARTITION BY event_type_id ORDER BY count(*) DESC, meeting_name) = 1
), worded AS (
    SELECT *, regexp_extract_all(meeting_name, '[A-Za-z0-9]+') AS words
    FROM pages LEFT JOIN names USING (event_type_id)
)
SELECT * EXCLUDE (words),
       CASE WHEN 'FB' IN words THEN 'facebook_paid_ads'
            WHEN 'YT' IN words THEN 'youtube_paid_ads'
            WHEN 'TC' IN words THEN 'tiktok_paid_ads' END AS suggested_channel
FROM worded
