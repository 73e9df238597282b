-- uses: booking_documents
SELECT * EXCLUDE (tracking_channel, rule, previous_booking_id, delivery_id, verdict)
FROM booking_documents
WHERE delivery_id IS NULL AND verdict = 'ok'
