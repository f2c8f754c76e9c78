SELECT 'act_' || object_id AS ad_account_id, name, business.id AS business_id, business.name AS business_name,
       coalesce(json_type(answer) <> 'VARCHAR' AND json_integer(answer) = 1, false) AS accepted_tos,
       business IS NOT NULL AND accepted_tos AS supports_custom_audiences,
       object_id = '700000000000001' AS excluded
FROM (SELECT *, strict_json(user_tos_accepted)->'$.custom_audience_tos' AS answer FROM api_objects WHERE kind = 'ad_account')
