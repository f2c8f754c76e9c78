WITH minutes AS (
    SELECT stage, epoch_minute(ts) AS tick, count(*) AS point_count, avg(metric_value) AS queue_size
    FROM metric_points
    WHERE metric_name = 'QueueSize' AND isfinite(metric_value) AND ingested_at <= ts + INTERVAL 900 SECONDS
    GROUP BY ALL
)
SELECT m.stage, to_timestamp(m.tick * 60) AS minute_start, m.point_count, m.queue_size,
       m.queue_size - earlier.queue_size AS change_5m
FROM minutes m LEFT JOIN minutes earlier ON earlier.stage = m.stage AND earlier.tick = m.tick - 5
