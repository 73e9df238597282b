-- uses: lead_events
WITH last_changes AS (
    SELECT * FROM lead_events
    WHERE action = 'deleted' OR data_type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY lead_id
                               ORDER BY changed_at DESC, event_id DESC NULLS LAST,
                                        delivery_id DESC) = 1
)
SELECT lead_id, display_name, status_label, changed_at,
       CASE WHEN lead_id IN (SELECT lead_id FROM leads) THEN 'updated' ELSE 'inserted' END AS change
FROM last_changes
WHERE action IS DISTINCT FROM 'deleted'
UNION ALL
SELECT lead_id, display_name, status_label, NULL, 'kept'
FROM leads ANTI JOIN last_changes USING (lead_id)
