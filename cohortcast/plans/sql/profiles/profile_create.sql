WITH judged AS (
    SELECT object_id AS request_id, company_id,
           CASE WHEN t.token_id IS NULL THEN 'invalid_token' WHEN len(missing) > 0 THEN 'missing_scopes'
                WHEN ad_account_id IS NULL THEN 'unknown_ad_account' WHEN NOT has_business THEN 'no_business'
                ELSE 'ok' END AS outcome,
           ad_account_id, a.name AS ad_account_name, business_id, business_name, t.user_id, user_name,
           to_timestamp(time_created) AS created_at, coalesce(t.issued_at, created_at) AS token_issued_at
    FROM api_objects r
    LEFT JOIN live_tokens t ON t.token_id = r.token_id
    LEFT JOIN account_users a ON a.user_id = t.user_id AND ad_account_id = 'act_' || regexp_replace(account_id, '^act_', '')
    WHERE kind = 'create_request'
)
SELECT * FROM judged WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT request_id, company_id, outcome FROM judged WHERE outcome <> 'ok'
