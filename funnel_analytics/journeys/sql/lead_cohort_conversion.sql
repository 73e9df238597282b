-- uses: lead_to_booking_conversion
SELECT date_trunc('week', lead_date)::DATE AS cohort_week,
       coalesce(nullif(funnel, ''), 'unknown') AS funnel, count(*) AS leads,
       count(*) FILTER (days_to_book = 0) AS booked_same_day,
       count(*) FILTER (days_to_book <= 7) AS booked_7d, count(days_to_book) AS booked_30d,
       booked_30d / count(*) AS conversion_rate, median(days_to_book) AS median_days_to_book
FROM lead_to_booking_conversion
WHERE lead_date IS NOT NULL
GROUP BY 1, 2
