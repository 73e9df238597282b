WITH RECURSIVE links AS (
    SELECT node, 'email:' || lower(trim(email, ' ')) AS email
    FROM (SELECT 'lead:' || lead_id AS node, lead_email AS email FROM lead_owners
          UNION SELECT 'visitor:' || visitor_key, email FROM video_feed)
    WHERE node IS NOT NULL AND trim(email, ' ') <> ''
), edges AS (
    SELECT node AS a, email AS b FROM links UNION SELECT email, node FROM links
), reach AS (
    SELECT DISTINCT email AS origin, email AS node FROM links
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = node WHERE b > origin
), members AS (
    SELECT node, min(origin) AS contact_id FROM reach GROUP BY node
), contacts AS (
    SELECT contact_id, count(DISTINCT node) AS contact_nodes,
           count(DISTINCT booking_id) AS contact_bookings
    FROM members LEFT JOIN bookings ON node = 'email:' || lower(trim(invitee_email, ' '))
    GROUP BY contact_id
)
SELECT node, contact_id, contact_nodes, contact_bookings
FROM members JOIN contacts USING (contact_id)
