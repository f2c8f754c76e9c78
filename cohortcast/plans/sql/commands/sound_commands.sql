-- The sound commands, with the profile and dataset that their event or connection names.
SELECT d.* REPLACE (coalesce(d.profile_id, c.profile_id) AS profile_id), c.dataset_id, settings_id, created_at
FROM command_decode d
JOIN delivery_commands USING (event_revision)
LEFT JOIN dataset_connections c USING (connection_id)
WHERE reject_reason IS NULL
