-- Each line with every minute whose judged period holds it, whether or not the line has arrived by then.
WITH arrivals AS (
    SELECT log_id, min(ingested_at) AS arrived FROM service_logs GROUP BY log_id
), periods AS (
    SELECT stage, 'heartbeat' AS monitor, arrived, (floor(epoch(logged_at) / 3600)::BIGINT + 1) * 60 + unnest(range(60)) AS tick
    FROM log_records JOIN arrivals USING (log_id)
    WHERE log_group = 'worker' AND contains(message, 'event consumer heartbeat')
    UNION ALL
    SELECT stage, 'api_errors', arrived, epoch_minute(request_time) + 1 + unnest(range(60))
    FROM access_requests JOIN arrivals USING (log_id)
    WHERE request_time IS NOT NULL AND status BETWEEN 500 AND 599
), counts AS (
    SELECT stage, monitor, tick, count(*) FILTER (arrived <= to_timestamp(tick * 60)) AS on_time,
           count(*) FILTER (arrived <= to_timestamp(tick * 60 + 60)) AS a_minute_later
    FROM periods GROUP BY ALL
), clock AS (
    SELECT stage, monitor, unnest(generate_series(min(tick), max(tick) + 1)) AS tick FROM counts GROUP BY stage, monitor
), judged AS (
    SELECT stage, monitor, to_timestamp(tick * 60) AS sent_at, coalesce(on_time, 0) AS observed,
           coalesce(lag(on_time) OVER alarm, 0) AS earlier, coalesce(lag(a_minute_later) OVER alarm, 0) AS recounted,
           if(monitor = 'heartbeat', ['insufficient_data', 'alarm', 'ok'], ['ok', 'alert', 'alert']) AS by_count
    FROM clock LEFT JOIN counts USING (stage, monitor, tick)
    WINDOW alarm AS (PARTITION BY stage, monitor ORDER BY tick)
)
SELECT stage, monitor, sent_at, by_count[least(observed, 2) + 1] AS state, by_count[least(earlier, 2) + 1] AS previous_state,
       observed, if(by_count[least(recounted, 2) + 1] <> previous_state, 'correction', 'change') AS kind
FROM judged
WHERE state <> previous_state AND sent_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
