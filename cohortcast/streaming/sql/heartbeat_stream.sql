SELECT stage, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (contains(message, 'event consumer heartbeat')) AS heartbeats,
       max(logged_at) FILTER (contains(message, 'event consumer heartbeat')) AS last_heartbeat_at,
       CASE heartbeats WHEN 0 THEN 'insufficient_data' WHEN 1 THEN 'alarm' ELSE 'ok' END AS state
FROM log_records WHERE log_group = 'worker'
GROUP BY stage, hour_start
