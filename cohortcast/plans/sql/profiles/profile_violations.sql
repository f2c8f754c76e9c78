SELECT * FROM (
    SELECT coalesce(p.profile_id, object_id) AS profile_id,
           unnest([
               if(half_audience, 'half_audience', NULL),
               if(object_id IS NOT NULL AND coalesce(status, '') NOT IN ('archived', 'disabled', 'enabled'), 'bad_status', NULL),
               if(p.profile_id IS NULL, 'not_stored', NULL),
               if(object_id IS NULL, 'not_listed', NULL),
               if(p.profile_id = object_id AND p.company_id IS DISTINCT FROM o.company_id, 'company_mismatch', NULL)
           ]) AS violation,
           coalesce(p.company_id, o.company_id) AS company_id
    FROM profile_tokens p FULL JOIN (SELECT * FROM api_objects WHERE kind = 'profile') o ON object_id = p.profile_id
) WHERE violation IS NOT NULL
