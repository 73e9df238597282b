-- uses: spend_transform, bookings_to_date
WITH calendar AS (
    SELECT channel, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM spend_transform
    WHERE channel IS NOT NULL
    GROUP BY channel
), days AS (
    SELECT c.channel, day, coalesce(spend, 0) AS spend,
           (SELECT count(*) FROM bookings_to_date b
            WHERE b.channel = c.channel AND booking_date = day) AS bookings
    FROM calendar c
    LEFT JOIN spend_transform s ON s.channel = c.channel AND s.date = day
), streaks AS (
    SELECT *, sum(bookings) OVER (PARTITION BY channel ORDER BY day) AS streak FROM days
)
SELECT channel, day, spend, bookings,
       sum(spend) OVER week / nullif(sum(bookings) OVER week, 0) AS cost_7d,
       sum(spend) OVER four_weeks / nullif(sum(bookings) OVER four_weeks, 0) AS cost_28d,
       count(*) FILTER (bookings = 0) OVER (PARTITION BY channel, streak ORDER BY day)::INT
           AS dry_days
FROM streaks
WINDOW week AS (PARTITION BY channel ORDER BY day ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY channel ORDER BY day ROWS 27 PRECEDING)
