-- uses: accepted_requests
SELECT entity_id AS lead_id, delivery_id, doc ->> '$.event.id' AS event_id,
       doc ->> '$.event.action' AS action, json_type(doc, '$.event.data') AS data_type,
       doc ->> '$.event.data.display_name' AS display_name,
       doc ->> '$.event.data.status_label' AS status_label,
       try_cast(regexp_extract(doc ->> '$.event.date_created',
                               '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                AS TIMESTAMPTZ) AS changed_at
FROM accepted_requests
WHERE provider = 'crm' AND (doc ->> '$.event.object_type') = 'lead' AND changed_at IS NOT NULL
