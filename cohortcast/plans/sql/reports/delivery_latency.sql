WITH successes AS (
    SELECT event_revision, file_name, min(logged_at) AS delivered_at, min(attempt) - 1 AS failures_before
    FROM (SELECT *, row_number() OVER (PARTITION BY event_revision, file_name ORDER BY logged_at, log_id) AS attempt
          FROM logged_results)
    WHERE result = 'delivered' GROUP BY ALL
)
SELECT event_revision, file_name, payload_type, delivered_at, failures_before,
       greatest(epoch_us(delivered_at) - epoch_us(created_at), 0) / 1e6 AS latency_seconds
FROM command_file_status JOIN successes USING (event_revision, file_name) JOIN delivery_commands USING (event_revision)
