SELECT count(*) AS leads, count(*) FILTER (concat(lead_owner, lead_email) = '') AS missing,
       missing / nullif(count(*), 0) AS share
FROM leads
