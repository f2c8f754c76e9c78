-- Each event with its connection, quick settings and profile, and the first check that it fails.
SELECT e.revision, e.event_time, e.payload_type, e.subscription_id, e.connection_id, e.snapshot_id, c.dataset_id,
       p.profile_id, p.ad_account_id, p.audience_id AS profile_audience_id,
       q.audience_id AS quick_audience_id, q.audience_name AS quick_audience_name, q.historical_data_enabled,
       CASE WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN payload_type <> 'PerformDelivery' AND c.connection_id IS NULL THEN 'no_connection'
            WHEN q.state = 'malformed' THEN 'bad_quick_settings'
            WHEN p.profile_id IS NULL THEN 'no_profile'
            WHEN (p.audience_id IS NULL) <> (p.audience_name IS NULL) THEN 'bad_profile'
            ELSE 'routed' END AS outcome
FROM event_decode e
LEFT JOIN dataset_connections c ON c.connection_id = e.connection_id
LEFT JOIN quick_settings_decode q ON q.source = if(e.connection_id IS NULL, 'event', 'connection')
                                 AND q.source_id = coalesce(e.connection_id, e.revision::VARCHAR)
LEFT JOIN stored_profiles p ON p.profile_id = coalesce(e.profile_id, c.profile_id)
