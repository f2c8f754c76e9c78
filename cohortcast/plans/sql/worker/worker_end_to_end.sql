SELECT event_revision, settings_id, count(DISTINCT job_id) AS job_count,
       count(DISTINCT job_id) FILTER (ok) AS delivered_jobs, count(DISTINCT job_id) FILTER (NOT ok) AS failed_jobs,
       count(member_count) AS batch_count, coalesce(sum(member_count), 0)::BIGINT AS member_count,
       coalesce(sum(email_count), 0)::BIGINT AS email_count, coalesce(sum(maid_count), 0)::BIGINT AS maid_count
FROM worker_jobs LEFT JOIN worker_batches USING (job_id)
GROUP BY event_revision, settings_id
