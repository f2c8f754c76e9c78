SELECT settings_id, r.revision, profile_id, ad_account_id,
       coalesce(quick_audience_name, default_audience_name) AS audience_name, '' AS description, count(*) AS event_count
FROM settings_resolution s
JOIN (SELECT *, (SELECT default_audience_name FROM event_targets t WHERE t.revision = e.revision) AS default_audience_name
      FROM event_routes e) r ON r.revision = s.decided_by
WHERE source = 'create'
GROUP BY ALL
