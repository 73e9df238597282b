-- uses: triaged_requests, accepted_requests
SELECT delivery_id, t.dt, t.outcome, t.status_code, a.entity_id AS lead_id, a.source_file,
       a.received_at + INTERVAL 600 SECOND AS due_at
FROM triaged_requests t
LEFT JOIN accepted_requests a USING (provider, delivery_id)
WHERE provider = 'crm'
