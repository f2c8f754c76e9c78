WITH companies AS (
    SELECT company_id FROM api_objects WHERE kind = 'disconnect_request' AND company_id IS NOT NULL
), ids AS (
    SELECT profile_id FROM api_objects WHERE kind IN ('enable_request', 'archive_request') AND profile_id IS NOT NULL
), matched AS (
    SELECT *, NOT EXISTS (FROM companies) OR company_id IN (FROM companies) AS by_company,
              NOT EXISTS (FROM ids) OR profile_id IN (FROM ids) AS by_id
    FROM profile_tokens WHERE NOT half_audience
)
SELECT * FROM (
    SELECT unnest([if(by_company, 'by_company', NULL), if(by_id, 'by_id', NULL), if(by_company AND by_id, 'both', NULL), 'neither']) AS search,
           profile_id, company_id, ad_account_id, user_id
    FROM matched
) WHERE search IS NOT NULL
