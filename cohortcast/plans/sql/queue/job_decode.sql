WITH sound AS (
    SELECT job_id, json_integer(doc->'$.event_revision') AS event_revision, json_string(doc->'$.file') AS file_name,
           json_integer(doc->'$.snapshot_id') AS snapshot_id, (doc->>'$.type') IS NOT DISTINCT FROM 'file' AS is_retry
    FROM (SELECT job_id, strict_json(payload) AS doc FROM job_queue)
    WHERE event_revision IS NOT NULL AND file_name IS NOT NULL AND (snapshot_id IS NOT NULL OR (doc->>'$.snapshot_id') IS NULL)
)
SELECT job_id, file_name IS NOT NULL AS accepted, event_revision, file_name, snapshot_id, is_retry
FROM job_queue LEFT JOIN sound USING (job_id)
