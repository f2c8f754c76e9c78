SELECT log_id, stage, log_group, logged_at, coalesce(json_type(doc) = 'OBJECT', false) AS is_json,
       json_string(doc->'$.level') AS level, json_string(doc->'$.logger_name') AS logger_name,
       json_string(doc->'$.message') AS message, json_string(doc->'$.stack_trace') AS stack_trace
FROM (SELECT DISTINCT ON (log_id) *, strict_json(line) AS doc FROM service_logs WHERE log_group IN ('worker', 'api'))
