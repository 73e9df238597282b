-- uses: triaged_requests
SELECT provider, delivery_id, received_at, dt, entity_id, body, doc,
       CASE WHEN provider = 'booking' THEN 'raw/calendly_webhook_events/dt=' || dt || '/invitee_'
            ELSE 'raw/crm_events/dt=' || dt || '/crm_event_'
       END || entity_id || '.json' AS source_file
FROM triaged_requests
WHERE outcome = 'accepted'
