-- uses: accepted_requests
-- All three possible tries of every message, each with the body that it would read.
WITH tries AS (
    SELECT delivery_id, entity_id AS lead_id, source_file, unnest([1, 2, 3]) AS attempt,
           received_at + to_seconds(unnest([600, 720, 840])) AS tried_at
    FROM accepted_requests
    WHERE provider = 'crm'
)
SELECT t.*,
       CASE WHEN (b.doc ->> '$.event.object_type') = 'lead' THEN b.doc END AS lead_doc,
       coalesce(json_type(lead_doc, '$.event.data'), 'OBJECT') = 'OBJECT' AS succeeds
FROM tries t
JOIN accepted_requests b ON b.source_file = t.source_file AND b.received_at <= t.tried_at
QUALIFY row_number() OVER (PARTITION BY t.delivery_id, attempt
                           ORDER BY b.received_at DESC, b.delivery_id DESC) = 1
