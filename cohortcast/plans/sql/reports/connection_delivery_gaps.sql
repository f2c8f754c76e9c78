WITH catalogue AS (
    SELECT dataset_id, snapshot_id, file_name, min(file_time) AS file_time
    FROM file_listings WHERE dataset_id IS NOT NULL AND snapshot_id IS NOT NULL GROUP BY ALL
), stamps AS (
    SELECT event_revision, json_string(doc->'$.metadata.timestamp') AS stamp,
           if(regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
              TRY_CAST(stamp AS TIMESTAMPTZ), NULL) AS until
    FROM (SELECT *, strict_json(payload) AS doc FROM delivery_commands)
), covers AS (
    SELECT connection_id, k.*, f.status
    FROM command_file_status f
    JOIN sound_commands c USING (event_revision)
    JOIN stamps USING (event_revision)
    JOIN catalogue k ON k.dataset_id = c.dataset_id AND k.file_name = f.file_name
    WHERE if(c.payload_type = 'snapshot-appended', k.snapshot_id = c.snapshot_id, file_time < until)
), owed AS (
    SELECT connection_id, k.*
    FROM dataset_connections c
    JOIN quick_settings_decode ON source = 'connection' AND source_id = connection_id
    JOIN catalogue k ON k.dataset_id = c.dataset_id
    WHERE historical_data_enabled OR file_time >= (SELECT min(file_time) FROM covers WHERE connection_id = c.connection_id)
)
SELECT o.*,
       CASE WHEN bool_or(status = 'pending') THEN 'pending' WHEN bool_or(status = 'failed') THEN 'failed'
            ELSE 'untracked' END AS state,
       coalesce(any_value(size), 0) AS row_count
FROM owed o
LEFT JOIN covers USING (connection_id, dataset_id, snapshot_id, file_name)
LEFT JOIN (SELECT dataset_id, snapshot_id, file_name, count(*) AS size FROM dataset_rows GROUP BY ALL)
    USING (dataset_id, snapshot_id, file_name)
GROUP BY o.connection_id, o.dataset_id, o.snapshot_id, o.file_name, o.file_time
HAVING count(*) FILTER (status = 'delivered') = 0
