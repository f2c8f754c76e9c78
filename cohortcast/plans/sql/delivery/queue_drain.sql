SELECT event_revision, file_name, f.status AS old_status, coalesce(arg_max(j.status, job_id), f.status) AS status,
       count(job_id) AS job_count, coalesce(sum(batch_count), 0)::BIGINT AS batch_count,
       coalesce(sum(member_count), 0)::BIGINT AS member_count
FROM command_file_status f
LEFT JOIN (SELECT * FROM queue_worker_stream JOIN job_decode USING (job_id)) j USING (event_revision, file_name)
GROUP BY event_revision, file_name, f.status
