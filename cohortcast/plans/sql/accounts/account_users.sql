-- Each ad account with each user who has access to it.
SELECT DISTINCT *
FROM ad_account_eligibility
JOIN (SELECT 'act_' || object_id AS ad_account_id, business IS NOT NULL AS has_business, unnest(user_ids) AS user_id
      FROM api_objects WHERE kind = 'ad_account') USING (ad_account_id)
WHERE user_id IS NOT NULL
