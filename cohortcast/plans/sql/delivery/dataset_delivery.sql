SELECT job_id, batch_no, audience_id, event_revision, dataset_id, snapshot_id, file_name, member_count, schema_codes, rows_sha256
FROM sent_batches WHERE payload_type <> 'PerformDelivery'
