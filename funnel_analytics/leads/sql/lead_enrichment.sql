-- uses: storing_tries
SELECT t.lead_id, lead_doc ->> '$.event.data.display_name' AS display_name,
       lead_doc ->> '$.event.data.status_label' AS status_label,
       lead_doc ->> '$.event.data.date_created' AS date_created,
       lead_owner, lead_email, funnel, tried_at AS processed_at
FROM storing_tries t
LEFT JOIN lead_owners o ON o.lead_id = t.lead_id AND o.available_at <= t.tried_at
QUALIFY row_number() OVER (PARTITION BY t.lead_id ORDER BY available_at DESC) = 1
