WITH files AS (
    SELECT company_id, c.payload_type, utc_day(c.created_at) AS day, event_revision, status
    FROM command_file_status JOIN sound_commands c USING (event_revision) LEFT JOIN stored_profiles USING (profile_id)
)
SELECT CASE grouping(company_id, day) WHEN 0 THEN 'day' WHEN 1 THEN 'company' ELSE 'total' END AS level,
       company_id, payload_type, day, count(DISTINCT event_revision) AS command_count,
       count(*) FILTER (status = 'pending') AS pending_files,
       count(*) FILTER (status = 'delivered') AS delivered_files,
       count(*) FILTER (status = 'failed') AS failed_files,
       failed_files / nullif(delivered_files + failed_files, 0) AS failure_rate
FROM files
GROUP BY GROUPING SETS ((company_id, payload_type, day), (company_id), ())
