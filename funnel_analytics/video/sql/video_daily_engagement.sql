-- uses: current_events
SELECT media_id, received_at::DATE AS view_date, count(*) AS views,
       count(DISTINCT visitor_key) AS viewers,
       avg(percent_viewed) FILTER (NOT isnan(percent_viewed)) AS avg_percent_viewed,
       count(*) FILTER (clicked) AS clicks
FROM current_events
GROUP BY ALL
