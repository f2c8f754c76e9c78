-- Quick settings of connections and subscription deliveries; an unset history flag stays null.
WITH docs AS (
    SELECT 'connection' AS source, connection_id AS source_id, strict_json(quick_settings) AS doc,
           quick_settings IS NULL OR regexp_full_match(quick_settings, '\s*null\s*') AS absent
    FROM dataset_connections
    UNION ALL
    SELECT 'event', revision::VARCHAR, strict_json(payload)->'$.quickSettings' AS own, coalesce(json_type(own), 'NULL') = 'NULL'
    FROM event_decode JOIN (SELECT DISTINCT revision, payload FROM event_feed) USING (revision)
    WHERE payload_type = 'PerformDelivery' AND reject_reason IS NULL
), judged AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false)
              AND coalesce(json_type(doc, '$.audience_id'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(doc, '$.audience_name'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(doc, '$.historical_data_enabled'), 'NULL') IN ('NULL', 'BOOLEAN') AS ok
    FROM docs
)
SELECT source, source_id, CASE WHEN absent THEN 'absent' WHEN ok THEN 'ok' ELSE 'malformed' END AS state,
       if(ok, doc->>'$.audience_id', NULL) AS audience_id,
       if(ok, doc->>'$.audience_name', NULL) AS audience_name,
       if(ok, (doc->>'$.historical_data_enabled') = 'true', NULL) AS historical_data_enabled
FROM judged
