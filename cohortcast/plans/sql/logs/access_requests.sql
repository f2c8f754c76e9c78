SELECT log_id, stage,
       nullif(json_string(doc->'$.requestId'), '-') AS request_id,
       nullif(json_string(doc->'$.ip'), '-') AS ip,
       try_strptime(regexp_extract(doc->>'$.requestTime', '^\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}$'),
                    '%d/%b/%Y:%H:%M:%S %z') AS request_time,
       nullif(json_string(doc->'$.httpMethod'), '-') AS http_method,
       nullif(json_string(doc->'$.resourcePath'), '-') AS resource_path,
       nullif(json_string(doc->'$.protocol'), '-') AS protocol,
       TRY_CAST(regexp_extract(json_string(doc->'$.status'), '^\d{1,9}$') AS INT) AS status,
       TRY_CAST(regexp_extract(json_string(doc->'$.responseLength'), '^\d{1,9}$') AS BIGINT) AS response_length
FROM (SELECT DISTINCT ON (log_id) *, strict_json(line) AS doc FROM service_logs WHERE log_group = 'access')
WHERE json_type(doc) = 'OBJECT'
