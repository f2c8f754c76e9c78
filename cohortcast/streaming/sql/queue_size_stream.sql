WITH jobs AS (
    SELECT job_id, event->>'$.payload_type' AS payload_type,
           json_string(event->'$.payload.subscriptionId') AS subscription_id,
           json_string(event->'$.payload.connection_id') AS connection_id
    FROM (SELECT job_id, strict_json(payload) AS doc FROM job_queue)
    JOIN (SELECT event_revision, strict_json(payload) AS event FROM delivery_commands)
      ON event_revision = json_integer(doc->'$.event_revision')
)
SELECT 'QueueSize' AS metric_name, 'Stage:prod' AS dimensions, count(*)::DOUBLE AS metric_value, max(job_id) AS newest_job_id
FROM job_queue
UNION ALL
SELECT 'LegacyDeliveryQueueSize', 'SubscriptionId:' || subscription_id || ',Stage:prod', count(*), max(job_id)
FROM jobs WHERE payload_type = 'PerformDelivery' AND subscription_id IS NOT NULL GROUP BY subscription_id
UNION ALL
SELECT 'DeliveryQueueSize', 'ConnectionId:' || connection_id || ',Stage:prod', count(*), max(job_id)
FROM jobs WHERE payload_type = 'snapshot-appended' AND connection_id IS NOT NULL GROUP BY connection_id
