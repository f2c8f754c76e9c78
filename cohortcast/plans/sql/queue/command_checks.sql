-- For each command the first precondition that any job of it would fail, or null.
SELECT c.event_revision, payload_type, dataset_id, s.audience_id,
       CASE WHEN payload_type IS NULL THEN 'bad_command'
            WHEN payload_type <> 'PerformDelivery' AND dataset_id IS NULL THEN 'no_connection'
            WHEN s.settings_id IS NULL THEN 'no_settings'
            WHEN p.profile_id IS NULL THEN 'no_profile'
            WHEN (p.audience_id IS NULL) <> (p.audience_name IS NULL) THEN 'bad_profile' END AS obstacle
FROM delivery_commands c
LEFT JOIN sound_commands d ON d.event_revision = c.event_revision
LEFT JOIN delivery_settings s ON s.settings_id = c.settings_id
LEFT JOIN stored_profiles p ON p.profile_id = d.profile_id
