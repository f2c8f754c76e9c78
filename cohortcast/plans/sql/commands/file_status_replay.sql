SELECT event_revision,
       '{"files":{' || coalesce(string_agg(to_json(file_name) || ':' || to_json(replayed.status), ',' ORDER BY file_name), '')
           || '},"type":"processing_files"}' AS status,
       count(*) FILTER (replayed.status <> stored.status) AS changed_files
FROM command_decode
LEFT JOIN command_file_status stored USING (event_revision)
LEFT JOIN file_status_stream replayed USING (event_revision, file_name)
WHERE status_type = 'processing_files'
GROUP BY event_revision
