WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY audience_id) AS emails
    FROM (SELECT DISTINCT audience_id, usable_email(email) AS person FROM audience_members) WHERE person IS NOT NULL
)
SELECT a.audience_id AS audience_a, b.audience_id AS audience_b, a.emails AS emails_a, b.emails AS emails_b,
       count(*) AS shared_emails, count(*) / (a.emails + b.emails - count(*)) AS jaccard
FROM people a JOIN people b ON a.person = b.person AND a.audience_id < b.audience_id
GROUP BY a.audience_id, b.audience_id, a.emails, b.emails
