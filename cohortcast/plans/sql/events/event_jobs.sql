WITH files AS (
    SELECT revision, entry_id, file_name, e.snapshot_id
    FROM event_outcomes e JOIN file_listings l ON l.event_revision = e.revision
    WHERE outcome = 'enqueued' AND payload_type <> 'connection-created'
    UNION ALL
    SELECT revision, entry_id, file_name, l.snapshot_id
    FROM event_outcomes e JOIN file_listings l ON l.dataset_id = e.dataset_id AND l.file_time < e.event_time
    WHERE outcome = 'enqueued' AND payload_type = 'connection-created'
)
SELECT revision AS event_revision, entry_id,
       (SELECT coalesce(max(job_id), 0) FROM job_queue) + row_number() OVER (ORDER BY revision, entry_id) AS job_id,
       file_name, snapshot_id,
       json_strip_nulls(to_json({event_revision: revision, file: file_name, snapshot_id: snapshot_id}))::VARCHAR AS payload
FROM files
