-- uses: triaged_requests
SELECT provider, delivery_id, unchecked_outcome AS outcome, entity_id, verified AS would_verify
FROM triaged_requests
