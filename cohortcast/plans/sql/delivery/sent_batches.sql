-- Every batch that working off the queue sends, of both file kinds.
WITH passed AS (
    SELECT j.*, dataset_id, snapshot_id
    FROM job_checks j JOIN job_decode USING (job_id) JOIN command_checks c ON c.event_revision = j.event_revision
    WHERE outcome = 'ok'
)
SELECT p.*, batch_no, member_count, fields, schema_codes, rows_sha256
FROM passed p JOIN subscription_batches USING (event_revision, file_name) WHERE payload_type = 'PerformDelivery'
UNION ALL
SELECT p.*, batch_no, member_count, fields, schema_codes, rows_sha256
FROM passed p JOIN dataset_batches USING (dataset_id, snapshot_id, file_name) WHERE payload_type <> 'PerformDelivery'
