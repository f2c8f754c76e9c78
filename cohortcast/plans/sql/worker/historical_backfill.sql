SELECT revision, entry_id, batch_no, connection_id, settings_id, b.dataset_id, b.snapshot_id, b.file_name,
       member_count, schema_codes, rows_sha256
FROM event_outcomes e
JOIN event_jobs j ON j.event_revision = e.revision
JOIN dataset_batches b ON b.dataset_id = e.dataset_id AND b.snapshot_id = j.snapshot_id AND b.file_name = j.file_name
WHERE payload_type = 'connection-created'
