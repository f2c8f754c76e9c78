SELECT user_id, ad_account_id, name, supports_custom_audiences,
       row_number() OVER (
           PARTITION BY user_id ORDER BY supports_custom_audiences DESC, name COLLATE en NULLS LAST, ad_account_id
       ) AS list_no
FROM account_users WHERE NOT excluded
