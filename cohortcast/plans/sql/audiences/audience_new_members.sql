WITH deliveries AS (
    SELECT audience_id, event_revision, count(*) AS member_count, count(DISTINCT member) AS distinct_members,
           count(DISTINCT member) FILTER (event_revision = first_revision) AS new_members
    FROM (SELECT *, min(event_revision) OVER (PARTITION BY audience_id, member) AS first_revision
          FROM audience_member_lists WHERE list_count(member) > 0)
    GROUP BY ALL
)
SELECT *, sum(new_members) OVER (PARTITION BY audience_id ORDER BY event_revision)::BIGINT AS audience_size FROM deliveries
