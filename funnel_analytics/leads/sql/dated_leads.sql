SELECT *, try_cast(regexp_extract(date_created, '^\d{4}-\d\d-\d\d') AS DATE) AS lead_date FROM leads
