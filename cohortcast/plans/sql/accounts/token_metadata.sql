SELECT token_id, true AS is_valid, t.user_id, coalesce(issued_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS issued_at,
       coalesce(array_to_string(granted, ','), '') AS scopes, array_to_string(missing, ',') AS missing_scopes,
       count(ad_account_id) AS account_count, count(*) FILTER (supports_custom_audiences) AS eligible_count
FROM live_tokens t
LEFT JOIN account_users a ON a.user_id = t.user_id AND NOT excluded AND list_contains(granted, 'ads_management')
GROUP BY ALL
UNION ALL
SELECT object_id, false, NULL, NULL, NULL, NULL, 0, 0 FROM api_objects WHERE kind = 'token' AND is_valid IS NOT TRUE
