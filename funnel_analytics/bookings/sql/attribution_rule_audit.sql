-- uses: booking_documents
SELECT rule, channel, tracking_channel, count(*) AS n_rows
FROM booking_documents
WHERE delivery_id IS NULL AND verdict = 'ok'
GROUP BY ALL
