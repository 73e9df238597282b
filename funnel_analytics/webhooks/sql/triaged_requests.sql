WITH deliveries AS (
    -- The made-up keys of the sample tables, as hex.
    SELECT 'booking' AS provider, hex('example-booking-key') AS key, * FROM booking_deliveries
    UNION ALL
    SELECT 'crm', '00112233445566778899aabbccddeeff', * FROM crm_deliveries
), decoded AS (
    SELECT provider, delivery_id, received_at, received_at::DATE AS dt,
           unhex(rpad(key, 128, '0'))::BIT AS key_block,
           coalesce(if(is_base64_encoded, try(decode(from_base64(body))), body), '') AS body,
           [string_split(h.value, ',') FOR h IN headers
            IF lower(h.name) = 'calendly-webhook-signature'][1] AS pieces,
           [h.value FOR h IN headers IF lower(h.name) = 'close-sig-timestamp'][1] AS crm_time,
           [h.value FOR h IN headers IF lower(h.name) = 'close-sig-hash'][1] AS crm_hash
    FROM deliveries
), signed AS (
    SELECT *,
           CASE WHEN provider = 'crm' THEN nullif(crm_time, '')
                ELSE [p[3:] FOR p IN pieces IF starts_with(p, 't=')][-1] || '.'
           END || nullif(body, '') AS message,
           CASE WHEN provider = 'crm' THEN crm_hash
                WHEN list_bool_and([contains(p, '=') FOR p IN pieces])
                THEN [p[4:] FOR p IN pieces IF starts_with(p, 'v1=')][-1]
           END AS claimed,
           CASE WHEN json_valid(body) THEN body END AS doc
    FROM decoded
), checked AS (
    SELECT *,
           sha256(xor(key_block, unhex(repeat('36', 64))::BIT)::BLOB || encode(message))
               AS inner_hash,
           sha256(xor(key_block, unhex(repeat('5c', 64))::BIT)::BLOB || unhex(inner_hash))
               AS digest,
           coalesce(digest = claimed, false) AS verified,
           nullif(CASE WHEN provider = 'booking'
                       THEN coalesce(nullif(doc ->> '$.payload.id', ''),
                                     string_split(rtrim(doc ->> '$.payload.uri', '/'), '/')[-1])
                       ELSE coalesce(nullif(doc ->> '$.event.lead_id', ''),
                                     CASE WHEN (doc ->> '$.event.object_type') = 'lead'
                                          THEN doc ->> '$.event.data.id' END)
                  END, '') AS entity_id
    FROM signed
)
SELECT provider, delivery_id, received_at, dt, body, doc, message, claimed, verified, entity_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN entity_id IS NULL THEN 'ignored'
            ELSE 'accepted' END AS unchecked_outcome,
       CASE WHEN verified THEN unchecked_outcome ELSE 'invalid_signature' END AS outcome,
       CASE outcome WHEN 'invalid_signature' THEN 401 WHEN 'invalid_json' THEN 400 ELSE 200 END
           AS status_code
FROM checked
