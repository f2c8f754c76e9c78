-- The old and the new jobs after the feed is consumed, and whether each passes its checks.
WITH sound AS (
    SELECT event_revision, payload_type, profile_id, connection_id
    FROM command_upsert JOIN command_events USING (event_revision)
    WHERE action = 'updated' OR event_revision IN (SELECT event_revision FROM command_statuses)
    UNION ALL
    SELECT revision, payload_type, profile_id, connection_id
    FROM command_upsert JOIN event_decode ON revision = event_revision WHERE action = 'inserted'
), jobs AS (
    SELECT job_id, event_revision, file_name, snapshot_id FROM job_decode WHERE accepted
    UNION ALL
    SELECT job_id, event_revision, file_name, snapshot_id FROM event_jobs
)
SELECT j.*, settings_id, payload_type, dataset_id, coalesce(
           p.profile_id IS NOT NULL AND (p.audience_id IS NULL) = (p.audience_name IS NULL)
           AND (payload_type = 'PerformDelivery' OR snapshot_id IS NOT NULL)
           AND settings_id IN (SELECT settings_id FROM delivery_settings
                               UNION SELECT settings_id FROM settings_resolution WHERE decided_by IS NOT NULL),
           false) AS ok
FROM jobs j
LEFT JOIN command_upsert USING (event_revision)
LEFT JOIN sound s USING (event_revision)
LEFT JOIN dataset_connections c USING (connection_id)
LEFT JOIN stored_profiles p ON p.profile_id = coalesce(s.profile_id, c.profile_id)
