SELECT event_revision, file_name,
       coalesce(last(result ORDER BY logged_at, log_id), f.status) AS status,
       count(log_id) AS report_count, count(*) FILTER (result = 'failed') AS failure_count, max(logged_at) AS last_report_at
FROM command_file_status f LEFT JOIN logged_results USING (event_revision, file_name)
GROUP BY event_revision, file_name, f.status
