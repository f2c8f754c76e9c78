SELECT dataset_id, snapshot_id, file_name, row_no,
       sha256(strftime(born, '%d')) AS birth_day,
       sha256(strftime(born, '%m')) AS birth_month,
       sha256(coalesce(year(born), r.birth_year)::VARCHAR) AS birth_year,
       sha256(full_lower(iso_3166_1_country)) AS country,
       coalesce(if(unique_id.type = 'sha256_email', unique_id.value, NULL),
                if(hashed_email.type = 'sha256_email', hashed_email.value, NULL),
                sha256_hashed_email.value) AS email,
       sha256(given) AS first_name,
       sha256(CASE WHEN unicode(given) > 65535 THEN '?' WHEN given <> '' THEN chr(unicode(given)) END) AS first_name_initial,
       sha256(CASE hl7_gender.gender WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' END) AS gender,
       sha256(full_lower(person_name.family_name)) AS last_name,
       coalesce(if(coalesce(unique_id.type, 'adid') IN ('adid', 'idfa'), unique_id.value, NULL),
                mobile_id_unique_identifier.value, android_advertising_id.value, apple_idfa.value) AS maid
FROM (SELECT *, utc_day(birthdate) AS born, full_lower(person_name.given_name) AS given FROM dataset_rows) r
