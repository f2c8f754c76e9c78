SELECT audience_id, count(*) AS member_count, count(*) FILTER (list_count(member) = 0) AS empty_members,
       count(DISTINCT member) FILTER (list_count(member) > 0) AS distinct_members,
       count(DISTINCT usable_email(email)) AS distinct_emails, count(DISTINCT usable_maid(maid)) AS distinct_maids,
       count(DISTINCT usable_email(email)) FILTER (file_status = 'delivered') AS delivered_emails
FROM audience_member_lists
GROUP BY audience_id
