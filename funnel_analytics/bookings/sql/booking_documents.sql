-- uses: accepted_requests
-- Every booking body, flattened: landed files (delivery_id null) and accepted requests.
WITH bodies AS (
    SELECT NULL::BIGINT AS delivery_id, source_file, CASE WHEN json_valid(body) THEN body END AS doc
    FROM booking_files
    WHERE ends_with(source_file, '.json')
    UNION ALL
    SELECT delivery_id, source_file, doc FROM accepted_requests WHERE provider = 'booking'
), parts AS (
    SELECT *, doc -> '$.payload' AS p, doc -> '$.payload.scheduled_event' AS s,
           ['facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads'] AS tracked
    FROM bodies
), fields AS (
    SELECT *,
           [string_split(rtrim(regexp_replace(nullif(u, ''), '^\w+://[^/?#]*|[?#].*', '', 'g'),
                               '/'),
                         '/')[-1]
            FOR u IN [p ->> 'uri', s ->> 'event_type', p ->> 'old_invitee']] AS ids,
           [try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                     AS TIMESTAMPTZ)
            FOR t IN [p ->> 'created_at', s ->> 'start_time', s ->> 'end_time']] AS times,
           p ->> '$.tracking.utm_campaign' AS campaign_raw,
           p ->> '$.tracking.utm_source' AS utm_source,
           [regexp_replace(q ->> 'answer', '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR q IN json_extract(p, '$.questions_and_answers[*]')
            IF regexp_matches(lower(q ->> 'question'), 'channel|source')] AS answers
    FROM parts
)
SELECT ids[1] AS booking_id, p ->> 'name' AS invitee_name, p ->> 'email' AS invitee_email,
       [c FOR c IN list_concat([campaign_raw, utm_source], answers) IF list_contains(tracked, c)][1]
           AS tracking_channel,
       coalesce(m.channel, tracking_channel) AS channel, campaign_raw,
       s ->> 'event_type' AS event_type_url, ids[2] AS event_type_id, times[1] AS booked_at,
       s ->> 'name' AS meeting_name, times[2] AS meeting_start_time, times[3] AS meeting_end_time,
       s ->> '$.event_memberships[0].user_email' AS employee_email,
       s ->> '$.event_memberships[0].user_name' AS employee_name,
       p ->> 'timezone' AS timezone, p ->> 'status' AS status,
       try_cast(p ->> 'rescheduled' AS BOOLEAN) AS rescheduled, source_file,
       CASE WHEN m.channel IS NOT NULL THEN 'event_type'
            WHEN tracking_channel = campaign_raw THEN 'utm_campaign'
            WHEN tracking_channel = utm_source THEN 'utm_source'
            WHEN tracking_channel IS NOT NULL THEN 'answer'
            ELSE 'none' END AS rule,
       ids[3] AS previous_booking_id, delivery_id,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) = 'OBJECT'
                 AND list_bool_and([coalesce(json_type(part), 'NULL') IN ('OBJECT', 'NULL')
                                    FOR part IN [p, s, json_extract(p, '$.tracking')]]) THEN 'ok'
            ELSE 'wrong_shape' END AS verdict
FROM fields
LEFT JOIN channel_map m ON m.event_type_id = ids[2]
