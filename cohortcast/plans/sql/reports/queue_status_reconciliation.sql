SELECT event_revision, file_name,
       CASE WHEN status IS NULL THEN 'orphan_job'
            WHEN status = 'pending' AND count(job_id) = 0 THEN 'lost_job'
            WHEN status = 'delivered' AND count(job_id) > 0 THEN 'redelivery'
            WHEN count(job_id) > 1 THEN 'duplicate_jobs'
            WHEN status = 'failed' AND count(job_id) = 0 THEN 'failed_not_retried' END AS finding,
       status, count(job_id) AS job_count, min(job_id) AS first_job_id
FROM command_file_status FULL JOIN (SELECT * FROM job_decode WHERE accepted) USING (event_revision, file_name)
GROUP BY event_revision, file_name, status
HAVING finding IS NOT NULL
