SELECT object_id AS audience_id, o.name, nullif(description, '') AS description, to_timestamp(time_created) AS created_at,
       ad_account_id, a.name AS ad_account_name, business_id, supports_custom_audiences
FROM api_objects o JOIN ad_account_eligibility a ON ad_account_id = 'act_' || account_id
WHERE kind = 'custom_audience'
