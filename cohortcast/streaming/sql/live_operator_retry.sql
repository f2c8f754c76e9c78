WITH retried AS (
    SELECT event_revision, file_name, job_id, obstacle IS NULL AND payload_type = 'PerformDelivery' AS passes
    FROM retry_whole_deliveries JOIN command_checks USING (event_revision)
), worked AS (
    SELECT event_revision, file_name, job_id, false AS submitted, status, batch_count, member_count
    FROM queue_worker_stream JOIN job_decode USING (job_id)
    UNION ALL
    SELECT r.event_revision, r.file_name, job_id, true, if(passes, 'delivered', 'failed'),
           count(batch_no), coalesce(sum(member_count), 0)
    FROM retried r
    LEFT JOIN subscription_batches b ON b.event_revision = r.event_revision AND b.file_name = r.file_name AND passes
    GROUP BY r.event_revision, r.file_name, job_id, passes
)
SELECT event_revision, file_name, f.status AS old_status, arg_max(w.status, job_id) AS status, count(*) AS job_count,
       count(*) FILTER (submitted) AS submitted_jobs, sum(batch_count)::BIGINT AS batch_count,
       sum(member_count)::BIGINT AS member_count
FROM command_file_status f JOIN worked w USING (event_revision, file_name)
GROUP BY event_revision, file_name, f.status
