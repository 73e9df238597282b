-- uses: current_events
SELECT media_id, milestone, count(*) AS views,
       count(*) FILTER (percent_viewed >= milestone / 100) AS reached, reached / views AS share
FROM (SELECT *, unnest([25, 50, 75, 100]) AS milestone FROM current_events)
WHERE percent_viewed BETWEEN 0 AND 1
GROUP BY media_id, milestone
