WITH assigned AS (
    SELECT m.id AS settings_id, last(m.audience ORDER BY logged_at, log_id) AS audience_id,
           min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS assignments
    FROM (SELECT *, regexp_extract(message, '^settings stored\. id=(\S+) audience=(\S+)$', ['id', 'audience']) AS m
          FROM log_records WHERE stage = 'prod' AND log_group = 'worker')
    WHERE m.id <> ''
    GROUP BY ALL
)
SELECT settings_id,
       CASE WHEN assignments IS NULL THEN 'kept' WHEN s.audience_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       coalesce(a.audience_id, s.audience_id) AS audience_id, coalesce(s.created_at, first_at) AS created_at,
       coalesce(last_at, s.updated_at) AS updated_at, coalesce(assignments, 0) AS assignment_count
FROM delivery_settings s FULL JOIN assigned a USING (settings_id)
