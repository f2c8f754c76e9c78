WITH counted AS (
    SELECT event_revision, c.payload_type, c.settings_id, status_type, count(status) AS files,
           count(*) FILTER (status = 'pending') AS pending_files,
           count(*) FILTER (status = 'delivered') AS delivered_files,
           count(*) FILTER (status = 'failed') AS failed_files
    FROM sound_commands c LEFT JOIN command_file_status USING (event_revision)
    GROUP BY ALL
)
SELECT event_revision, payload_type, settings_id, pending_files, delivered_files, failed_files, coalesce(jobs, 0) AS queued_jobs,
       CASE WHEN status_type <> 'processing_files' THEN status_type WHEN files = 0 THEN 'empty'
            WHEN pending_files > 0 THEN if(queued_jobs > 0, 'running', 'stalled')
            WHEN delivered_files = files THEN 'complete' WHEN failed_files = files THEN 'failed' ELSE 'mixed' END AS state
FROM counted LEFT JOIN (SELECT event_revision, count(*) AS jobs FROM job_decode GROUP BY ALL) USING (event_revision)
