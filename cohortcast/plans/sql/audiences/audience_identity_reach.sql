WITH identified AS (
    SELECT audience_id, cluster_id
    FROM (SELECT audience_id, coalesce('email:' || usable_email(email), 'maid:' || usable_maid(maid)) AS identifier
          FROM audience_members)
    LEFT JOIN identity_clusters USING (identifier)
), spread AS (
    SELECT cluster_id, count(DISTINCT audience_id) AS audiences FROM identified GROUP BY cluster_id
)
SELECT audience_id, count(*) AS member_count, count(*) - count(cluster_id) AS unidentified_members,
       count(DISTINCT cluster_id) AS identity_count, count(DISTINCT cluster_id) FILTER (audiences = 1) AS exclusive_identities
FROM identified LEFT JOIN spread USING (cluster_id)
GROUP BY audience_id
