SELECT event_revision,
       CASE WHEN event_revision NOT IN (SELECT event_revision FROM command_events) THEN 'bad_event'
            WHEN status_type IS NULL THEN 'bad_status' END AS reject_reason,
       payload_type, profile_id, subscription_id, connection_id, snapshot_id,
       status_type, len(json_keys(files)) AS file_count, details, stack_trace
FROM delivery_commands
LEFT JOIN (SELECT * FROM command_events JOIN command_statuses USING (event_revision)) USING (event_revision)
