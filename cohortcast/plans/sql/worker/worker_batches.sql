-- The batches that one run of the worker sends.
SELECT job_id, member_count, email_count, maid_count
FROM worker_jobs JOIN subscription_batches USING (event_revision, file_name) WHERE ok AND payload_type = 'PerformDelivery'
UNION ALL
SELECT job_id, member_count, email_count, maid_count
FROM worker_jobs JOIN dataset_batches USING (dataset_id, snapshot_id, file_name) WHERE ok
