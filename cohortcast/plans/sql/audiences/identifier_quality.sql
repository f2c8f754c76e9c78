SELECT source, source_id, field, count(*) - count(value) AS missing_count,
       count(*) FILTER (lower(value) IN ('', placeholder)) AS placeholder_count, count(good) AS usable_count,
       count(value) - placeholder_count - usable_count AS malformed_count, count(DISTINCT good) AS distinct_usable
FROM (SELECT source, source_id, unnest(['email', 'maid']) AS field, unnest([email, maid]) AS value,
             unnest([good_email, good_maid]) AS good, unnest([sha256(''), '00000000-0000-0000-0000-000000000000']) AS placeholder
      FROM record_identifiers)
GROUP BY source, source_id, field
