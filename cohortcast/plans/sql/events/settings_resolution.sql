WITH proposals AS (
    SELECT revision, settings_id,
           CASE WHEN s.audience_id IS NOT NULL THEN 'stored' WHEN profile_audience_id IS NOT NULL THEN 'profile'
                WHEN quick_audience_id IS NOT NULL THEN 'quick' ELSE 'create' END AS source,
           coalesce(s.audience_id, profile_audience_id, quick_audience_id) AS audience_id
    FROM event_routes r JOIN event_targets USING (revision) LEFT JOIN delivery_settings s USING (settings_id)
    WHERE r.outcome = 'routed'
), decisions AS (
    SELECT * FROM proposals
    WHERE source = 'create' OR source <> 'stored' AND audience_id IN (SELECT audience_id FROM custom_audience_accounts)
    QUALIFY row_number() OVER (PARTITION BY settings_id ORDER BY revision) = 1
), settled AS (
    SELECT p.revision, p.settings_id, coalesce(d.source, p.source) AS source,
           if(d.revision IS NULL, p.audience_id, d.audience_id) AS audience_id, d.revision AS decided_by
    FROM proposals p LEFT JOIN decisions d ON d.settings_id = p.settings_id AND d.revision <= p.revision
)
SELECT *, audience_id IS NULL OR audience_id IN (SELECT audience_id FROM custom_audience_accounts) AS resolved
FROM settled
