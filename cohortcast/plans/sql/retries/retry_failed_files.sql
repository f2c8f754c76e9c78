WITH retried AS (
    SELECT event_revision, file_name, coalesce(obstacle, if(f.payload_type = 'PerformDelivery', 'ok', 'no_snapshot_id')) AS outcome
    FROM command_file_status f JOIN command_checks USING (event_revision)
    WHERE status = 'failed'
)
SELECT r.event_revision, r.file_name, outcome, if(outcome = 'ok', 'delivered', 'failed') AS status,
       count(batch_no) AS batch_count, coalesce(sum(member_count), 0)::BIGINT AS member_count
FROM retried r
LEFT JOIN subscription_batches b ON b.event_revision = r.event_revision AND b.file_name = r.file_name AND outcome = 'ok'
GROUP BY ALL
