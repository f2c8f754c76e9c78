WITH located AS (
    SELECT event_revision, file_name, dataset_id, coalesce(c.snapshot_id, (
               SELECT l.snapshot_id FROM file_listings l
               WHERE l.dataset_id = c.dataset_id AND l.file_name = r.file_name
                 AND l.snapshot_id IS NOT NULL AND l.file_time < c.created_at
               ORDER BY l.file_time DESC, l.snapshot_id DESC LIMIT 1)) AS snapshot_id
    FROM retry_failed_files r JOIN sound_commands c USING (event_revision)
    WHERE outcome = 'no_snapshot_id'
), recovered AS (
    SELECT event_revision, file_name, 'ok' AS outcome, 'delivered' AS status,
           count(batch_no) AS batch_count, coalesce(sum(member_count), 0)::BIGINT AS member_count
    FROM located LEFT JOIN dataset_batches USING (dataset_id, snapshot_id, file_name)
    WHERE snapshot_id IS NOT NULL
    GROUP BY event_revision, file_name
)
SELECT * FROM recovered
UNION ALL
SELECT * FROM retry_failed_files ANTI JOIN recovered USING (event_revision, file_name)
