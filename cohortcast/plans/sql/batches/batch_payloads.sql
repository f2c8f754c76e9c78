SELECT event_revision, file_name, batch_no, member_count,
       to_json({
           schema: codes,
           data: list_transform(data, lambda member: list_transform(member, lambda value: coalesce(value, '')))
       })::VARCHAR AS payload
FROM subscription_batches
