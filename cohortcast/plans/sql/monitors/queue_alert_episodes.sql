WITH runs AS (
    SELECT stage, min(minute_start) AS first_minute, max(minute_start) AS last_minute, count(*) AS minute_count,
           count(*) FILTER (growing) AS growing_minutes, max(queue_size) AS peak_size
    FROM (SELECT *, epoch_minute(minute_start) - row_number() OVER (PARTITION BY stage ORDER BY minute_start) AS run
          FROM queue_monitor_stream WHERE out_of_control)
    GROUP BY stage, run
), candidates AS (
    SELECT stage, ts, metric_value,
           CASE metric_name WHEN 'LegacyDeliveryQueueSize' THEN subscription_id WHEN 'DeliveryQueueSize' THEN connection_id END AS target
    FROM metric_points WHERE target IS NOT NULL AND isfinite(metric_value)
)
SELECT r.*, target AS top_target, metric_value AS top_backlog
FROM runs r LEFT JOIN candidates c ON c.stage = r.stage AND ts >= first_minute AND ts < last_minute + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.stage, first_minute ORDER BY metric_value DESC, target) = 1
