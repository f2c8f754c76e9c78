WITH fresh AS (
    SELECT revision, envelope, settings_id,
           '{"files":{' || coalesce(string_agg(to_json(file_name) || ':"pending"', ',' ORDER BY file_name), '')
               || '},"type":"processing_files"}' AS status
    FROM event_outcomes JOIN event_envelopes USING (revision)
    LEFT JOIN (SELECT DISTINCT event_revision AS revision, file_name FROM event_jobs) USING (revision)
    WHERE outcome = 'enqueued'
    GROUP BY ALL
)
SELECT coalesce(c.event_revision, f.revision) AS event_revision,
       CASE WHEN f.revision IS NULL THEN 'kept' WHEN c.event_revision IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       coalesce(c.payload, f.envelope) AS payload,
       coalesce(c.settings_id, f.settings_id) AS settings_id,
       coalesce(f.status, c.status) AS status,
       coalesce(c.created_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS created_at,
       if(f.revision IS NULL, c.updated_at, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS updated_at
FROM delivery_commands c FULL JOIN fresh f ON f.revision = c.event_revision
