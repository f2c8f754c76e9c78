WITH leaving AS (
    SELECT * FROM profile_listing WHERE company_id IN (SELECT company_id FROM api_objects WHERE kind = 'disconnect_request')
)
SELECT company_id, 'archive_profile' AS action, profile_id AS target_id, 1::BIGINT AS profile_count FROM leaving
UNION ALL
SELECT company_id, 'revoke_user', token_user_id, count(*) FROM leaving WHERE token_user_id IS NOT NULL GROUP BY ALL
