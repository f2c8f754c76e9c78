WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY revision) - 1) // greatest(100, (count(*) OVER () + 3) // 4) AS page_no,
           revision IN (SELECT decided_by FROM settings_resolution) AS decides
    FROM event_ingest
)
SELECT page_no, min(revision) AS first_revision, max(revision) AS last_revision, count(*) AS event_count,
       max(revision) + 1 AS next_revision, count(*) FILTER (outcome = 'enqueued') AS enqueued_events,
       sum(paged.job_count)::BIGINT AS job_count, count(*) FILTER (decides) AS new_settings,
       ((SELECT count(*) FROM job_queue) + sum(sum(paged.job_count)) OVER (ORDER BY page_no))::BIGINT AS queue_size
FROM paged
GROUP BY page_no
