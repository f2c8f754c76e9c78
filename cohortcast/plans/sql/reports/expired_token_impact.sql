WITH held_up AS (
    SELECT profile_id, count(*) FILTER (status = 'pending') AS pending, count(*) FILTER (status = 'failed') AS failed,
           min(created_at) FILTER (status <> 'delivered') AS blocked_since
    FROM sound_commands JOIN command_file_status USING (event_revision) GROUP BY profile_id
)
SELECT profile_id, company_id, user_id,
       (SELECT count(*) FROM dataset_connections c WHERE c.profile_id = p.profile_id) AS connection_count,
       coalesce(pending, 0) AS pending_files, coalesce(failed, 0) AS failed_files, blocked_since,
       (SELECT o.profile_id FROM profile_tokens o
        WHERE o.token_valid AND o.company_id = p.company_id AND o.ad_account_id = p.ad_account_id
        ORDER BY o.created_at DESC, o.profile_id LIMIT 1) AS replacement_profile_id
FROM profile_tokens p LEFT JOIN held_up USING (profile_id)
WHERE NOT token_valid
