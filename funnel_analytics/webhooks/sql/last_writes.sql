-- uses: accepted_requests
SELECT *, count(*) OVER (PARTITION BY source_file) AS writes
FROM accepted_requests
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, delivery_id DESC) = 1
