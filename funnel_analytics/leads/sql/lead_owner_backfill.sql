-- uses: latest_owners
WITH filled AS (
    SELECT l AS before, l.lead_id,
           coalesce(nullif(l.lead_owner, ''), nullif(o.lead_owner, ''), l.lead_owner) AS lead_owner,
           coalesce(nullif(l.lead_email, ''), nullif(o.lead_email, ''), l.lead_email) AS lead_email,
           coalesce(nullif(l.funnel, ''), nullif(o.funnel, ''), l.funnel) AS funnel
    FROM leads l LEFT JOIN latest_owners o USING (lead_id)
)
SELECT * EXCLUDE (before),
       (lead_owner IS DISTINCT FROM before.lead_owner)::INT
       + (lead_email IS DISTINCT FROM before.lead_email)::INT
       + (funnel IS DISTINCT FROM before.funnel)::INT AS filled_fields
FROM filled
