-- uses: lead_tries, storing_tries
SELECT t.delivery_id, t.lead_id,
       CASE WHEN t.delivery_id = s.delivery_id AND t.attempt = s.attempt THEN 'written'
            WHEN t.lead_id IN (SELECT lead_id FROM leads) OR t.tried_at > s.tried_at
                 OR (t.tried_at = s.tried_at AND t.delivery_id > s.delivery_id) THEN 'skipped'
            WHEN t.attempt = 3 THEN 'dead_letter' END AS outcome,
       t.attempt AS attempts, t.tried_at AS finished_at
FROM lead_tries t
LEFT JOIN storing_tries s USING (lead_id)
QUALIFY row_number() OVER (PARTITION BY t.delivery_id ORDER BY outcome IS NULL, t.attempt) = 1
