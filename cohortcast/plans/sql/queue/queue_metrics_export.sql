SELECT metric_name, dimensions, metric_value, 'Count' AS unit, TIMESTAMPTZ '2025-04-01 00:00:00+00' AS ts,
       (row_number() OVER (ORDER BY metric_name, dimensions) - 1) // 1000 AS export_group
FROM queue_size_stream
