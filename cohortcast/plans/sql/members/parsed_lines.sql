-- Each delivery line, whether it is kept, and the record below its "data" key.
SELECT event_revision, file_name, line_no,
       doc IS NOT NULL OR regexp_full_match(line, '[ \t\r\n]*null[ \t\r\n]*') AS kept,
       doc->'$.data' AS data
FROM (SELECT *, strict_json(line) AS doc FROM delivery_lines)
