-- uses: booking_documents
WITH RECURSIVE latest AS (
    SELECT booking_id, previous_booking_id, channel
    FROM booking_documents
    WHERE delivery_id IS NULL AND verdict = 'ok' AND booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY source_file DESC) = 1
), chains AS (
    SELECT booking_id, booking_id AS original_booking_id, 0 AS reschedules,
           channel AS original_channel
    FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM latest p WHERE p.booking_id = l.previous_booking_id)
    UNION ALL
    SELECT l.booking_id, c.original_booking_id, c.reschedules + 1, c.original_channel
    FROM chains c JOIN latest l ON l.previous_booking_id = c.booking_id
)
SELECT booking_id, original_booking_id, reschedules, original_channel
FROM latest LEFT JOIN chains USING (booking_id)
