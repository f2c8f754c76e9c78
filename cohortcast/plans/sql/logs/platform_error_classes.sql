WITH failures AS (
    SELECT *, regexp_extract(message, '(?s)^platform request failed\. retries=(\d{1,9}) body=(.*)$', ['retries', 'body']) AS m
    FROM log_records WHERE log_group = 'worker'
)
SELECT log_id, stage, m.retries::BIGINT AS retries, json_integer(doc->'$.error.code') AS error_code,
       CASE WHEN error_code IN (1, 2, 4, 17, 341, 368) THEN 'retryable' WHEN error_code = 190 THEN 'invalid_token'
            ELSE 'final' END AS error_class,
       CASE WHEN error_class = 'retryable' AND retries < 5 THEN (10 * 2 ** retries)::BIGINT END AS next_delay_ms
FROM (SELECT *, strict_json(m.body) AS doc FROM failures WHERE m.retries <> '')
