SELECT event_revision, file_name,
       to_json({event_revision: event_revision::VARCHAR, file: file_name, type: 'file'})::VARCHAR AS payload,
       (SELECT coalesce(max(job_id), 0) FROM job_queue) + row_number() OVER (ORDER BY event_revision, file_name) AS job_id
FROM command_file_status
WHERE event_revision IN (SELECT event_revision FROM command_file_status WHERE status = 'failed')
