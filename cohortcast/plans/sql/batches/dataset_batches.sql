-- Each batch of each dataset file.
SELECT dataset_id, snapshot_id, file_name, batch_no, fields, schema_codes,
       count(*) AS member_count, count(email) AS email_count, count(maid) AS maid_count,
       sha256(string_agg(row_values, chr(10) ORDER BY row_no)) AS rows_sha256
FROM dataset_upload_rows
GROUP BY ALL
