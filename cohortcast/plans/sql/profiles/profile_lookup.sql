WITH pairs AS (
    SELECT company_id, profile_id FROM stored_profiles
    UNION
    SELECT company_id, profile_id FROM api_objects WHERE kind IN ('enable_request', 'archive_request')
), judged AS (
    SELECT a.*,
           CASE WHEN o.object_id IS NULL THEN 'no_such_profile'
                WHEN coalesce(status, '') NOT IN ('archived', 'disabled', 'enabled') THEN 'bad_status'
                WHEN p.profile_id IS NULL THEN 'not_stored'
                WHEN half_audience THEN 'bad_profile'
                ELSE 'found' END AS outcome
    FROM pairs a
    LEFT JOIN api_objects o ON kind = 'profile' AND object_id = a.profile_id AND o.company_id = a.company_id
    LEFT JOIN profile_tokens p ON p.profile_id = a.profile_id
    WHERE a.company_id IS NOT NULL AND a.profile_id IS NOT NULL
)
SELECT j.*, p.company_id AS stored_company_id, name, description, status, ad_account_id, ad_account_name,
       business_id, business_name, created_at, created_at AS updated_at, token_valid, token_user_id
FROM judged j
LEFT JOIN api_objects o ON object_id = j.profile_id AND outcome = 'found'
LEFT JOIN profile_tokens p ON p.profile_id = object_id
