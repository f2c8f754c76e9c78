SELECT job_id, j.event_revision, file_name,
       CASE WHEN NOT accepted THEN 'bad_job'
            WHEN c.event_revision IS NULL THEN 'no_command'
            WHEN obstacle IS NOT NULL THEN obstacle
            WHEN payload_type <> 'PerformDelivery' AND snapshot_id IS NULL THEN 'no_snapshot_id'
            ELSE 'ok' END AS outcome,
       payload_type, if(outcome = 'ok', c.audience_id, NULL) AS audience_id
FROM job_decode j LEFT JOIN command_checks c ON c.event_revision = j.event_revision
