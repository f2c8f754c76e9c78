SELECT revision, json_strip_nulls(to_json({
           metadata: {
               revision: revision,
               "timestamp": left(
                   strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%f'),
                   CASE 0 WHEN epoch_us(event_time) % 1000000 THEN 19 WHEN epoch_us(event_time) % 1000 THEN 23 ELSE 26 END
               ) || 'Z'
           },
           payload: {
               connection_id: connection_id,
               profileId: profile_id,
               quickSettings: if(q.state = 'ok', struct_pack(audience_id, audience_name, historical_data_enabled), NULL),
               snapshot_id: snapshot_id,
               subscriptionId: subscription_id,
               transactionBatchId: transaction_batch_id
           },
           payload_type: payload_type
       }))::VARCHAR AS envelope
FROM event_decode
LEFT JOIN quick_settings_members q ON q.source = 'event' AND q.source_id = revision::VARCHAR
WHERE reject_reason IS NULL
