-- uses: accepted_requests
WITH arrivals AS (
    SELECT entity_id AS lead_id, min(received_at) AS arrived_at
    FROM accepted_requests
    WHERE provider = 'crm' AND entity_id NOT IN (SELECT lead_id FROM leads)
    GROUP BY entity_id
), delays AS (
    SELECT [600, 3600, 21600, 86400, 172800, 604800] AS seconds
), lookups AS (
    SELECT a.lead_id, delay_seconds, o.lead_owner
    FROM (SELECT *, unnest((SELECT seconds FROM delays)) AS delay_seconds FROM arrivals) a
    LEFT JOIN lead_owners o
        ON o.lead_id = a.lead_id AND available_at <= arrived_at + to_seconds(delay_seconds)
    QUALIFY row_number() OVER (PARTITION BY a.lead_id, delay_seconds ORDER BY available_at DESC) = 1
)
SELECT delay_seconds, count(lead_id) AS leads, count(nullif(lead_owner, '')) AS with_owner,
       with_owner / nullif(count(lead_id), 0) AS share
FROM (SELECT unnest(seconds) AS delay_seconds FROM delays)
LEFT JOIN lookups USING (delay_seconds)
GROUP BY delay_seconds
