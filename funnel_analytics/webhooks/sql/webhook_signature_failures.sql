-- uses: triaged_requests
SELECT provider, dt,
       CASE WHEN body = '' THEN 'empty_body'
            WHEN claimed IS NULL OR message IS NULL THEN 'no_signature'
            ELSE 'wrong_digest' END AS cause,
       count(*) AS requests, count(entity_id) AS usable, min(received_at) AS first_at,
       max(received_at) AS last_at, count(*) / min(of_day) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY provider, dt) AS of_day FROM triaged_requests)
WHERE NOT verified
GROUP BY provider, dt, cause
