SELECT profile_id, company_id, row_number() OVER (PARTITION BY company_id ORDER BY list_no) AS display_no,
       name, ad_account_name, regexp_replace(ad_account_id, '^act_', '') AS account_number,
       if(token_valid, 'Enabled', 'Disabled') AS status_label, updated_at
FROM profile_listing WHERE status = 'enabled'
