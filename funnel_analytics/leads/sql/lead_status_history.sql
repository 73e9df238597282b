-- uses: lead_events
WITH counted AS (
    SELECT * FROM lead_events
    WHERE status_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, changed_at
                               ORDER BY event_id DESC NULLS LAST, delivery_id DESC) = 1
), marked AS (
    SELECT *, status_label IS DISTINCT FROM
              lag(status_label) OVER (PARTITION BY lead_id ORDER BY changed_at) AS opens
    FROM counted
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY lead_id ORDER BY changed_at)::INT AS version
    FROM marked
)
SELECT lead_id, version, status_label, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY lead_id ORDER BY version) AS valid_to,
       count(*) AS events
FROM numbered
GROUP BY lead_id, version, status_label
