SELECT audience_id, field_code, count(*) AS member_count, count(value) AS filled_count, count(value) / count(*) AS filled_share
FROM (SELECT audience_id, unnest(member) AS value,
             unnest(['DOBD', 'DOBM', 'DOBY', 'COUNTRY', 'EMAIL', 'FN', 'FI', 'GEN', 'LN', 'MADID']) AS field_code
      FROM audience_member_lists)
GROUP BY audience_id, field_code
