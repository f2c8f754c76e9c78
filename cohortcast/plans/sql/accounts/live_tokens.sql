-- The valid tokens, with the required permissions that each lacks.
SELECT object_id AS token_id, token_user.id AS user_id, token_user.name AS user_name, to_timestamp(issued_at) AS issued_at,
       coalesce(scopes, []) AS granted,
       list_filter(['ads_management', 'business_management'], lambda s: NOT list_contains(coalesce(scopes, []), s)) AS missing
FROM api_objects WHERE kind = 'token' AND is_valid
