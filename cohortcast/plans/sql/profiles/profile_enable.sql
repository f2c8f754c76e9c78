SELECT r.object_id AS request_id, r.profile_id,
       CASE WHEN o.object_id IS NULL THEN 'no_such_profile'
            WHEN coalesce(o.status, '') NOT IN ('archived', 'disabled', 'enabled') THEN 'bad_status'
            WHEN o.status <> 'disabled' THEN 'wrong_status'
            WHEN p.profile_id IS NULL THEN 'not_stored'
            WHEN half_audience THEN 'bad_profile'
            WHEN NOT token_valid THEN 'invalid_token'
            WHEN a.ad_account_id IS NULL THEN 'unknown_ad_account'
            ELSE 'ok' END AS outcome,
       o.status AS old_status, if(outcome = 'ok', 'enabled', o.status) AS new_status
FROM api_objects r
LEFT JOIN api_objects o ON o.kind = 'profile' AND o.object_id = r.profile_id AND o.company_id = r.company_id
LEFT JOIN profile_tokens p ON p.profile_id = r.profile_id
LEFT JOIN account_users a ON a.user_id = token_user_id AND a.ad_account_id = 'act_' || regexp_replace(p.ad_account_id, '^act_', '')
WHERE r.kind = 'enable_request'
