-- uses: lead_to_booking_conversion, latest_owners
SELECT lead_owner, count(*) AS leads, count(booking_id) AS booked, sum(rate) AS expected,
       booked / nullif(expected, 0) AS lift
FROM (SELECT lead_owner, booking_id,
             avg((booking_id IS NOT NULL)::INT)
                 OVER (PARTITION BY coalesce(nullif(o.funnel, ''), 'unknown')) AS rate
      FROM lead_to_booking_conversion JOIN latest_owners o USING (lead_id)
      WHERE lead_date IS NOT NULL AND lead_owner <> '' AND trim(lead_email, ' ') <> '')
GROUP BY lead_owner
