SELECT profile_id, company_id, p.ad_account_id,
       CASE WHEN a.ad_account_id IS NULL THEN 'vanished'
            WHEN NOT supports_custom_audiences THEN 'ineligible'
            WHEN a.business_id IS DISTINCT FROM p.business_id THEN 'moved'
            WHEN a.name IS DISTINCT FROM p.ad_account_name THEN 'renamed'
            ELSE 'unchanged' END AS finding,
       a.name AS ad_account_name, a.business_id, a.business_name
FROM stored_profiles p
LEFT JOIN ad_account_eligibility a ON a.ad_account_id = 'act_' || regexp_replace(p.ad_account_id, '^act_', '')
