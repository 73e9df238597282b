-- uses: lead_tries
SELECT * FROM lead_tries
WHERE succeeds AND lead_id NOT IN (SELECT lead_id FROM leads)
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY tried_at, delivery_id) = 1
