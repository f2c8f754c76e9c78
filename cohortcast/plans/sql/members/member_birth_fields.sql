WITH texts AS (
    SELECT *, regexp_extract(
        upper(json_string(data->'$.birthdate')),
        '^(\d{4}-\d\d-\d\d)T(\d\d):([0-5]\d):(\d\d)(?:\.(\d{0,9}))?(?:Z|([+-])(\d\d):([0-5]\d)(?::([0-5]\d))?)$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'oh', 'om', 'os']) AS t
    FROM parsed_lines WHERE kept
), parts AS (
    SELECT *, TRY_CAST(t.h AS INT) AS h, TRY_CAST(t.m AS INT) AS m, TRY_CAST(t.s AS INT) AS s,
           ('0' || t.oh)::INT * 3600 + ('0' || t.om)::INT * 60 + ('0' || t.os)::INT AS offset_seconds
    FROM texts
), dates AS (
    SELECT *, CASE
        WHEN offset_seconds <= 18 * 3600
         AND (h < 24 AND s < 60 OR (h, m, s) = (23, 59, 60) OR (h, m, s) = (24, 0, 0) AND trim(t.fraction, '0') = '')
        THEN TRY_CAST(t.day AS DATE)
             + to_seconds(h * 3600 + m * 60 + least(s, 59) + if(t.sign = '-', offset_seconds, -offset_seconds))
        END AS born
    FROM parts
)
SELECT event_revision, file_name, line_no,
       sha256(strftime(born, '%d')) AS birth_day,
       sha256(strftime(born, '%m')) AS birth_month,
       sha256(coalesce(year(born), json_integer(data->'$.birth_year'))::VARCHAR) AS birth_year
FROM dates
