SELECT event_revision, unnest(json_keys(files)) AS file_name, unnest(files->>'$.*') AS status, payload_type, settings_id
FROM command_events
JOIN command_statuses USING (event_revision)
JOIN (SELECT event_revision, settings_id FROM delivery_commands) USING (event_revision)
