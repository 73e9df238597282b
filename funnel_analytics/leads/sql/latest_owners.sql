SELECT * FROM lead_owners
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY available_at DESC) = 1
