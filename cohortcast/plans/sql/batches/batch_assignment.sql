SELECT event_revision, file_name, line_no,
       row_number() OVER (PARTITION BY event_revision, file_name ORDER BY line_no) - 1 AS member_no,
       member_no // 10000 AS batch_no,
       member_no % 10000 AS batch_position
FROM parsed_lines WHERE kept
