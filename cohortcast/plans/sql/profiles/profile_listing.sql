SELECT p.profile_id, p.company_id,
       row_number() OVER (PARTITION BY p.company_id ORDER BY list_position NULLS LAST, p.profile_id) AS list_no,
       name, description, status, ad_account_id, ad_account_name, business_id, business_name,
       created_at, created_at AS updated_at, true AS supports_custom_audiences, true AS accepted_tos,
       token_valid, token_user_id
FROM api_objects o JOIN profile_tokens p ON p.profile_id = o.object_id AND p.company_id = o.company_id
WHERE kind = 'profile' AND status IN ('archived', 'disabled', 'enabled') AND NOT half_audience
