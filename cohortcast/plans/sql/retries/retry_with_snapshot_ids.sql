WITH repaired AS (
    SELECT job_id, event_revision, file_name, if(c.payload_type = 'snapshot-appended', c.snapshot_id, (
               SELECT l.snapshot_id FROM file_listings l
               WHERE l.dataset_id = c.dataset_id AND l.file_name = j.file_name
                 AND l.snapshot_id IS NOT NULL AND l.file_time < c.created_at
               ORDER BY l.file_time DESC, l.snapshot_id DESC LIMIT 1)) AS snapshot_id
    FROM job_checks j JOIN sound_commands c USING (event_revision)
    WHERE outcome = 'no_snapshot_id'
)
SELECT *, if(snapshot_id IS NULL, NULL,
             to_json({event_revision: event_revision, file: file_name, snapshot_id: snapshot_id})::VARCHAR) AS payload
FROM repaired
