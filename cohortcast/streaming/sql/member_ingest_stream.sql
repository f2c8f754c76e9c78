WITH files AS (
    SELECT event_revision, file_name, sum(email_count) AS emails, sum(maid_count) AS maids, count(*) AS batches,
           list_sort(list_distinct(flatten(list(fields)))) AS filled
    FROM subscription_batches GROUP BY event_revision, file_name
)
SELECT event_revision, file_name, line_count, dropped, kept AS member_count,
       coalesce(emails, 0)::BIGINT AS email_count, coalesce(maids, 0)::BIGINT AS maid_count,
       coalesce(batches, 0) AS batch_count, coalesce(array_to_string(batch_codes(filled), ','), '') AS schema_codes
FROM line_validation LEFT JOIN files USING (event_revision, file_name)
