SELECT event_revision, file_name, batch_no, schema_codes, member_count, empty_members, first_line_no, last_line_no
FROM subscription_batches
