-- The event in each command's payload; only the commands whose event is sound.
SELECT event_revision, json_string(doc->'$.payload_type') AS payload_type,
       if(payload_type = 'PerformDelivery', json_uuid(doc->'$.payload.profileId'), NULL) AS profile_id,
       if(payload_type = 'PerformDelivery', json_uuid(doc->'$.payload.subscriptionId'), NULL) AS subscription_id,
       if(payload_type <> 'PerformDelivery', json_uuid(doc->'$.payload.connection_id'), NULL) AS connection_id,
       if(payload_type = 'snapshot-appended', json_integer(doc->'$.payload.snapshot_id'), NULL) AS snapshot_id
FROM (SELECT *, strict_json(payload) AS doc FROM delivery_commands)
WHERE CASE payload_type
    WHEN 'PerformDelivery' THEN profile_id || subscription_id || json_uuid(doc->'$.payload.transactionBatchId') IS NOT NULL
    WHEN 'snapshot-appended' THEN connection_id IS NOT NULL AND snapshot_id IS NOT NULL
    WHEN 'connection-created' THEN connection_id IS NOT NULL
END
