WITH members AS (
    SELECT revision, event_time, payload_type,
           if(payload_type = 'PerformDelivery', json_uuid(doc->'$.profileId'), NULL) AS profile,
           if(payload_type = 'PerformDelivery', json_uuid(doc->'$.subscriptionId'), NULL) AS subscription,
           if(payload_type = 'PerformDelivery', json_uuid(doc->'$.transactionBatchId'), NULL) AS batch,
           if(payload_type <> 'PerformDelivery', json_uuid(doc->'$.connection_id'), NULL) AS connection,
           if(payload_type = 'snapshot-appended', json_integer(doc->'$.snapshot_id'), NULL) AS snapshot,
           CASE payload_type
               WHEN 'PerformDelivery' THEN profile IS NOT NULL AND subscription IS NOT NULL AND batch IS NOT NULL
               WHEN 'snapshot-appended' THEN connection IS NOT NULL AND snapshot IS NOT NULL
               WHEN 'connection-created' THEN connection IS NOT NULL
           END AS sound
    FROM (SELECT DISTINCT *, strict_json(payload) AS doc FROM event_feed)
)
SELECT revision, event_time, payload_type,
       CASE WHEN sound IS NULL THEN 'unsupported_type' WHEN NOT sound THEN 'bad_payload' END AS reject_reason,
       if(sound, profile, NULL) AS profile_id, if(sound, subscription, NULL) AS subscription_id,
       if(sound, batch, NULL) AS transaction_batch_id, if(sound, connection, NULL) AS connection_id,
       if(sound, snapshot, NULL) AS snapshot_id
FROM members
