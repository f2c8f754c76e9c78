SELECT revision, outcome, profile_id, dataset_id,
       'profile_' || profile_id || coalesce(':subscription_' || subscription_id, ':connection_' || connection_id) AS settings_id,
       coalesce('Subscription ' || subscription_id, 'Connection ' || connection_id) || ' Audience' AS default_audience_name
FROM event_routes WHERE outcome = 'routed'
UNION ALL BY NAME
SELECT revision, outcome FROM event_routes WHERE outcome <> 'routed'
