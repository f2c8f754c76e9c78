WITH blocked AS (
    SELECT event_revision, file_count
    FROM sound_commands JOIN profile_tokens USING (profile_id)
    WHERE NOT token_valid AND event_revision IN (SELECT event_revision FROM command_file_status WHERE status = 'pending')
)
SELECT event_revision, file_count IS NOT NULL AS overwritten,
       if(overwritten, '{"details":"token no longer valid","type":"invalid_token"}', c.status) AS status,
       coalesce(file_count, 0) AS dropped_files, updated_at
FROM delivery_commands c LEFT JOIN blocked USING (event_revision)
