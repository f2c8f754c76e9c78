WITH files AS (
    SELECT audience_id, event_revision, file_name, status, f.payload_type, dataset_id, snapshot_id AS event_snapshot_id
    FROM command_file_status f JOIN delivery_settings USING (settings_id) JOIN sound_commands USING (event_revision)
)
SELECT audience_id, event_revision, file_name, NULL::BIGINT AS snapshot_id, line_no AS source_no, status AS file_status,
       m.* EXCLUDE (event_revision, file_name, line_no)
FROM files JOIN subscription_members m USING (event_revision, file_name)
WHERE payload_type = 'PerformDelivery'
UNION ALL
SELECT audience_id, event_revision, file_name, snapshot_id, row_no, status, m.* EXCLUDE (dataset_id, snapshot_id, file_name, row_no)
FROM files JOIN dataset_members m USING (dataset_id, file_name)
WHERE payload_type = 'connection-created' OR snapshot_id = event_snapshot_id
