SELECT event_revision, file_name, count(*) AS line_count,
       count(*) FILTER (l.kept) AS kept,
       count(*) FILTER (NOT l.kept) AS dropped,
       min(line_no) FILTER (NOT l.kept) AS first_dropped_line
FROM parsed_lines l
GROUP BY event_revision, file_name
