-- uses: daily_calls_booked_by_source
WITH daily AS (
    SELECT * FROM daily_calls_booked_by_source WHERE booking_date IS NOT NULL
), calendar AS (
    SELECT source,
           unnest((SELECT generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY)
                   FROM daily))::DATE AS booking_date
    FROM (SELECT DISTINCT source FROM daily)
), history AS (
    SELECT source, booking_date, coalesce(bookings, 0) AS bookings,
           list(coalesce(bookings, 0)) OVER (PARTITION BY source ORDER BY booking_date
                                             ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM calendar LEFT JOIN daily USING (source, booking_date)
)
SELECT source, booking_date, bookings,
       CASE WHEN len(earlier) = 28 THEN list_avg(earlier) END AS baseline_mean,
       CASE WHEN len(earlier) = 28 THEN list_stddev_samp(earlier) END AS baseline_stddev,
       CASE WHEN list_unique(earlier) > 1 THEN (bookings - baseline_mean) / baseline_stddev END
           AS z_score
FROM history
