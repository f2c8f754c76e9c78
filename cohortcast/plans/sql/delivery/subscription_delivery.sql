SELECT job_id, batch_no, audience_id, event_revision, file_name, member_count, schema_codes, rows_sha256
FROM sent_batches WHERE payload_type = 'PerformDelivery'
