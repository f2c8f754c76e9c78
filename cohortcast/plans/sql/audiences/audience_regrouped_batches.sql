WITH members AS (
    SELECT audience_id, event_revision, member,
           row_number() OVER (PARTITION BY audience_id ORDER BY event_revision, file_name, snapshot_id, source_no) - 1 AS member_no,
           member_no // 10000 AS batch_no
    FROM audience_member_lists
), headers AS (
    SELECT audience_id, batch_no, filled_fields(member) AS fields FROM members GROUP BY audience_id, batch_no
)
SELECT audience_id, batch_no, count(*) AS member_count, min(event_revision) AS first_revision, max(event_revision) AS last_revision,
       array_to_string(batch_codes(fields), ',') AS schema_codes,
       sha256(string_agg(joined_values(sent), chr(10) ORDER BY member_no)) AS rows_sha256
FROM (SELECT *, list_select(member, fields) AS sent FROM members JOIN headers USING (audience_id, batch_no))
GROUP BY audience_id, batch_no, fields
