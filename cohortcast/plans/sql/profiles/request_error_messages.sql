WITH refused AS (
    SELECT request_id, outcome, missing, coalesce(account_id, '') || '. ' AS account
    FROM profile_create JOIN api_objects ON object_id = request_id LEFT JOIN live_tokens USING (token_id)
    UNION ALL BY NAME
    SELECT request_id, outcome, profile_id, old_status, ad_account_id || ': ' AS account
    FROM profile_enable LEFT JOIN stored_profiles USING (profile_id)
)
SELECT request_id, outcome, if(outcome IN ('no_such_profile', 'not_stored'), 404, 400) AS http_status,
       CASE outcome
           WHEN 'invalid_token' THEN 'user access token has expired or been invalidated'
           WHEN 'missing_scopes' THEN 'user access token missing required permissions: ' || array_to_string(missing, ', ')
           WHEN 'wrong_status'
               THEN 'invalid profile ' || profile_id || ': profiles with status ' || old_status || ' cannot be activated'
           WHEN 'unknown_ad_account'
               THEN 'invalid ad account ' || account || 'ad account does not exist or cannot be accessed by user'
           WHEN 'no_business' THEN 'invalid ad account ' || account
               || 'ad account does not support custom audiences as it is not associated with a business'
           ELSE 'could not find profile with id ' || coalesce(profile_id, '')
       END AS message
FROM refused WHERE outcome NOT IN ('ok', 'bad_status', 'bad_profile')
