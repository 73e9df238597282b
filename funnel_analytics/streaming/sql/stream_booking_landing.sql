-- uses: last_writes
SELECT source_file, dt, entity_id AS invitee_id, delivery_id, received_at, writes, body
FROM last_writes
WHERE provider = 'booking'
