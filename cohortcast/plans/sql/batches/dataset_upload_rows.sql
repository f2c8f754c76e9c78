-- Each dataset member with its place in its batch and its upload row.
WITH members AS (
    SELECT dataset_id, snapshot_id, file_name, row_no, email, maid,
           row_number() OVER (PARTITION BY dataset_id, snapshot_id, file_name ORDER BY row_no) - 1 AS member_no,
           member_no // 10000 AS batch_no,
           [birth_day, birth_month, birth_year, country, email, first_name, first_name_initial, gender, last_name, maid] AS member
    FROM dataset_members
), headers AS (
    SELECT dataset_id, snapshot_id, file_name, batch_no, filled_fields(member) AS fields
    FROM members GROUP BY dataset_id, snapshot_id, file_name, batch_no
)
SELECT *, member_no % 10000 AS batch_position,
       array_to_string(batch_codes(fields), ',') AS schema_codes, joined_values(sent) AS row_values
FROM (SELECT *, list_select(member, fields) AS sent FROM members JOIN headers USING (dataset_id, snapshot_id, file_name, batch_no))
