-- uses: last_writes
SELECT provider, dt, entity_id, delivery_id, writes, body FROM last_writes
