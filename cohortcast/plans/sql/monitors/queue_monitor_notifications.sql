WITH clock AS (
    SELECT stage, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM queue_minute_series GROUP BY stage
), signals AS (
    SELECT stage, minute_start,
           CASE WHEN full_window THEN if(out_of_control, 'alert', 'ok')
                WHEN count(full_window) OVER (PARTITION BY stage ORDER BY minute_start ROWS 59 PRECEDING) = 0 THEN 'no_data'
           END AS signal
    FROM clock LEFT JOIN queue_out_of_control USING (stage, minute_start)
), states AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY stage ORDER BY minute_start), 'ok') AS state
    FROM signals
), changes AS (
    SELECT *, state <> lag(state, 1, 'ok') OVER (PARTITION BY stage ORDER BY minute_start) AS changed FROM states
)
SELECT stage, minute_start, state, if(changed, 'change', 'reminder') AS kind, minute_start + INTERVAL 900 SECONDS AS notify_at
FROM changes
QUALIFY changed OR state <> 'ok'
    AND (epoch(minute_start) - max(epoch(minute_start)) FILTER (changed) OVER (PARTITION BY stage ORDER BY minute_start)) % 3600 = 0
