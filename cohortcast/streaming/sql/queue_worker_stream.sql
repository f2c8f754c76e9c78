WITH sent AS (
    SELECT job_id, count(*) AS batches, sum(member_count) AS members, list_sort(list_distinct(flatten(list(fields)))) AS filled
    FROM sent_batches GROUP BY job_id
)
SELECT job_id, outcome, if(outcome = 'ok', 'delivered', 'failed') AS status,
       coalesce(batches, 0) AS batch_count, coalesce(members, 0)::BIGINT AS member_count,
       coalesce(array_to_string(batch_codes(filled), ','), '') AS schema_codes
FROM job_checks LEFT JOIN sent USING (job_id)
