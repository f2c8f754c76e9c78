SELECT r.object_id AS request_id, r.profile_id,
       CASE WHEN o.object_id IS NULL THEN 'no_such_profile' WHEN p.profile_id IS NULL THEN 'archived_not_stored'
            ELSE 'archived' END AS outcome,
       o.status AS old_status, if(o.object_id IS NULL, NULL, 'archived') AS new_status
FROM api_objects r
LEFT JOIN api_objects o ON o.kind = 'profile' AND o.object_id = r.profile_id AND o.company_id = r.company_id
LEFT JOIN stored_profiles p ON p.profile_id = r.profile_id
WHERE r.kind = 'archive_request'
