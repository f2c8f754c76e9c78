-- Each batch of each subscription file with its header codes and data rows.
WITH members AS (
    SELECT event_revision, file_name, line_no, batch_no,
           [birth_day, birth_month, birth_year, country, email, first_name, first_name_initial, gender, last_name, maid] AS member
    FROM subscription_members JOIN batch_assignment USING (event_revision, file_name, line_no)
), headers AS (
    SELECT event_revision, file_name, batch_no, filled_fields(member) AS fields
    FROM members GROUP BY event_revision, file_name, batch_no
)
SELECT event_revision, file_name, batch_no,
       batch_codes(fields) AS codes,
       array_to_string(batch_codes(fields), ',') AS schema_codes,
       list(list_select(member, fields) ORDER BY line_no) AS data,
       sha256(string_agg(joined_values(sent), chr(10) ORDER BY line_no)) AS rows_sha256,
       count(*) AS member_count, count(member[5]) AS email_count, count(member[10]) AS maid_count,
       count(*) FILTER (list_count(member) = 0) AS empty_members,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no, fields
FROM (SELECT *, list_select(member, fields) AS sent FROM members JOIN headers USING (event_revision, file_name, batch_no))
GROUP BY event_revision, file_name, batch_no, fields
