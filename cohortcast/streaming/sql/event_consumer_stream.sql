SELECT event_revision, entry_id, file_name, j.snapshot_id, settings_id, audience_id
FROM event_jobs j JOIN event_outcomes ON revision = event_revision
