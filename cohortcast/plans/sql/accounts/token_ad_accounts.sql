SELECT token_id, user_id, ad_account_id, name, business_id, business_name, accepted_tos, supports_custom_audiences
FROM live_tokens JOIN account_users USING (user_id)
WHERE list_contains(granted, 'ads_management') AND NOT excluded
