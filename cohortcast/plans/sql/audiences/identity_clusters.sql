WITH RECURSIVE links AS (
    SELECT 'email:' || good_email AS a, 'maid:' || good_maid AS b FROM record_identifiers
    UNION
    SELECT 'maid:' || good_maid, 'email:' || good_email FROM record_identifiers
), labels(identifier, cluster_id) USING KEY (identifier) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.cluster_id)
    FROM labels changed JOIN links ON a = changed.identifier JOIN recurring.labels known ON known.identifier = b
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
