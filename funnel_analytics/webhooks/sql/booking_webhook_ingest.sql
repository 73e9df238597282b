-- uses: triaged_requests, accepted_requests, booking_documents
SELECT t.delivery_id, t.dt, t.outcome, t.status_code, a.entity_id AS invitee_id, a.source_file,
       d.tracking_channel AS channel
FROM triaged_requests t
LEFT JOIN accepted_requests a USING (provider, delivery_id)
LEFT JOIN booking_documents d USING (delivery_id)
WHERE provider = 'booking'
