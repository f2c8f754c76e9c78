WITH texts AS (
    SELECT *, json_string(data->'$.iso_3166_1_country') AS code,
           json_string(data->'$.person_name.given_name') AS given,
           json_string(data->'$.person_name.family_name') AS surname
    FROM parsed_lines WHERE kept
), lowered AS (
    SELECT * REPLACE (full_lower(code) AS code, full_lower(given) AS given, full_lower(surname) AS surname) FROM texts
)
SELECT event_revision, file_name, line_no,
       sha256(code) AS country,
       sha256(given) AS first_name,
       sha256(CASE WHEN unicode(given) > 65535 THEN '?' WHEN given <> '' THEN chr(unicode(given)) END) AS first_name_initial,
       sha256(CASE data->>'$.hl7_gender.gender' WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' END) AS gender,
       sha256(surname) AS last_name
FROM lowered
