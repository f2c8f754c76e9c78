WITH targets AS (
    SELECT settings_id, audience_id FROM delivery_settings
    UNION
    SELECT settings_id, audience_id FROM settings_resolution WHERE decided_by IS NOT NULL
), posts AS (
    SELECT coalesce(audience_id, settings_id) AS subject, count(*) AS posts, sum(member_count) AS members
    FROM worker_jobs JOIN worker_batches USING (job_id) LEFT JOIN targets USING (settings_id)
    GROUP BY ALL
), files AS (
    SELECT event_revision, file_name, created_at
    FROM command_upsert JOIN command_file_status USING (event_revision) WHERE action = 'kept'
    UNION
    SELECT event_revision, file_name, created_at FROM command_upsert JOIN event_jobs USING (event_revision)
)
SELECT 'queue_size' AS measure, '00:00' AS subject,
       ((SELECT count(*) FROM job_queue) + (SELECT count(*) FROM event_jobs))::DOUBLE AS value
UNION ALL SELECT 'queue_size', '00:05', 0
UNION ALL SELECT 'post_count', subject, posts FROM posts
UNION ALL SELECT 'member_count', subject, members FROM posts
UNION ALL
SELECT 'latency_seconds', event_revision || '/' || file_name,
       greatest(epoch_us(TIMESTAMPTZ '2025-04-01 00:05:00+00') - epoch_us(created_at), 0) / 1e6
FROM files SEMI JOIN (SELECT * FROM worker_jobs WHERE ok) USING (event_revision, file_name)
UNION ALL
SELECT 'failure_alerts', event_revision || '/' || file_name, count(*) FROM worker_jobs WHERE NOT ok GROUP BY ALL
