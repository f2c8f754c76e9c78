-- Each command's status; only the commands whose status is sound.
WITH docs AS (SELECT event_revision, strict_json(status) AS doc, doc->>'$.type' AS status_type FROM delivery_commands)
SELECT event_revision, status_type, doc->'$.files' AS files
FROM docs
WHERE status_type = 'processing_files' AND json_type(doc, '$.files') = 'OBJECT'
  AND len(list_filter(doc->>'$.files.*', lambda s: s IN ('pending', 'delivered', 'failed'))) = len(json_keys(doc, '$.files'))
UNION ALL BY NAME
SELECT event_revision, status_type, doc->>'$.details' AS details, doc->>'$.stack_trace' AS stack_trace
FROM docs
WHERE status_type IN ('invalid_token', 'audience_creation_failed') AND json_type(doc, '$.details') = 'VARCHAR'
  AND coalesce(json_type(doc, '$.stack_trace'), 'NULL') IN ('NULL', 'VARCHAR')
