SELECT payload_type, coalesce(subscription_id, connection_id) AS target_id, count(*) AS job_count,
       count(*) FILTER (is_retry) AS retry_jobs, count(DISTINCT event_revision) AS command_count,
       min(place) AS first_position, max(place) AS last_position, min(created_at) AS oldest_command_at
FROM (SELECT *, row_number() OVER (ORDER BY job_id) AS place FROM job_decode) JOIN sound_commands USING (event_revision)
GROUP BY ALL
