-- uses: booking_documents, last_writes
SELECT booking_id, channel, booked_at::DATE AS booking_date, source_file
FROM booking_documents
WHERE verdict = 'ok'
  AND (delivery_id IN (SELECT delivery_id FROM last_writes WHERE provider = 'booking')
       OR source_file NOT IN (SELECT source_file FROM last_writes))
