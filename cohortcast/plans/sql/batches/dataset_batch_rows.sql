SELECT dataset_id, snapshot_id, file_name, row_no, batch_no, batch_position, schema_codes, row_values
FROM dataset_upload_rows
