WITH posts AS (
    SELECT *, regexp_extract(message, '^posting (\d{1,9}) members to audience (\S+)$', ['size', 'audience']) AS m
    FROM log_records WHERE log_group = 'worker'
)
SELECT stage, m.audience AS audience_id, utc_day(logged_at) AS day, count(*) AS post_count,
       sum(size)::BIGINT AS member_count, count(*) FILTER (size >= 10000) AS full_batches, min(size) AS smallest_batch
FROM (SELECT *, TRY_CAST(m.size AS BIGINT) AS size FROM posts)
WHERE size IS NOT NULL
GROUP BY ALL
