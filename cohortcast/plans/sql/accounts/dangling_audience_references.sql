SELECT *, if(audience_id IN (SELECT object_id FROM api_objects WHERE kind = 'custom_audience'), 'no_ad_account', 'no_audience') AS reason
FROM (SELECT 'settings' AS source, settings_id AS source_id, audience_id FROM delivery_settings
      UNION ALL SELECT 'profile', profile_id, audience_id FROM stored_profiles
      UNION ALL SELECT source, source_id, audience_id FROM quick_settings_decode WHERE source = 'connection')
ANTI JOIN custom_audience_accounts USING (audience_id)
WHERE audience_id IS NOT NULL
