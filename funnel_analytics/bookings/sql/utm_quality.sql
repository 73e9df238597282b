SELECT CASE WHEN campaign_raw IS NULL THEN 'null'
            WHEN campaign_raw IN ('facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads')
            THEN 'tracked'
            WHEN regexp_full_match(campaign_raw, '\d{1,3}(\.\d{1,3}){3}')
                 AND list_max(try_cast(string_split(campaign_raw, '.') AS INT[])) <= 255
            THEN 'ip_address'
            ELSE 'other' END AS kind,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM bookings) AS share
FROM bookings
GROUP BY kind
