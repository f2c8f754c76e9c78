SELECT page_no, min(revision) AS first_revision, max(revision) AS last_revision,
       count(*) AS event_count, max(revision) + 1 AS next_revision
FROM (SELECT revision, (row_number() OVER (ORDER BY revision) - 1) // 100 AS page_no FROM event_feed GROUP BY revision)
GROUP BY page_no
