-- The logged result of each attempt to deliver a file in the main stage.
SELECT log_id, logged_at, TRY_CAST(m.revision AS BIGINT) AS event_revision, m.file AS file_name,
       if(m.result = 'success', 'delivered', 'failed') AS result
FROM (SELECT *, regexp_extract(message, '(?s)^delivery (success|failed)\. revision=(\d+) file=(.*)$', ['result', 'revision', 'file']) AS m
      FROM log_records WHERE stage = 'prod' AND log_group = 'worker')
WHERE event_revision IS NOT NULL
