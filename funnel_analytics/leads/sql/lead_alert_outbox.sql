-- uses: lead_enrichment
SELECT lead_id, processed_at,
       concat_ws(chr(10), '*New CRM Lead*',
                 'Name: ' || coalesce(display_name, 'None'),
                 'Lead ID: ' || lead_id,
                 'Created: ' || coalesce(date_created, 'None'),
                 'Status: ' || coalesce(status_label, 'None'),
                 'Email: ' || coalesce(nullif(lead_email, ''), 'pending'),
                 'Owner: ' || coalesce(nullif(lead_owner, ''), 'pending (not yet assigned)'),
                 'Funnel: ' || coalesce(nullif(funnel, ''), 'unknown')) AS alert_text
FROM lead_enrichment
