SELECT revision, outcome, settings_id, count(job_id) AS job_count, count(DISTINCT file_name) AS file_count,
       CASE WHEN outcome <> 'enqueued' THEN NULL
            WHEN revision IN (SELECT event_revision FROM delivery_commands) THEN 'update'
            ELSE 'insert' END AS command_action
FROM event_outcomes LEFT JOIN event_jobs ON event_revision = revision
GROUP BY revision, outcome, settings_id
