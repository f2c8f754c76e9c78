WITH clock AS (
    SELECT stage, unnest(generate_series(min(minute_start), TIMESTAMPTZ '2025-03-31 23:44:00+00', INTERVAL 1 MINUTE)) AS minute_start
    FROM queue_minute_series GROUP BY stage
), minutes AS (
    SELECT *, count(full_window) OVER (PARTITION BY stage ORDER BY minute_start ROWS 59 PRECEDING) = 0 AS silent
    FROM clock LEFT JOIN queue_out_of_control USING (stage, minute_start)
), signals AS (
    SELECT stage, monitor, minute_start, CASE WHEN alerts THEN 'alert' WHEN NOT alerts THEN 'ok' WHEN silent THEN 'no_data' END AS signal
    FROM (SELECT *, unnest(['growing', 'not_changing', 'not_empty', 'out_of_control']) AS monitor,
                 unnest([growing, not_changing, not_empty, out_of_control]) AS alerts FROM minutes)
), states AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY stage, monitor ORDER BY minute_start), 'ok') AS state
    FROM signals
), changes AS (
    SELECT *, state <> lag(state, 1, 'ok') OVER (PARTITION BY stage, monitor ORDER BY minute_start) AS changed FROM states
)
SELECT stage, monitor, minute_start, state, if(changed, 'change', 'reminder') AS kind,
       minute_start + INTERVAL 900 SECONDS AS notify_at
FROM changes
QUALIFY changed OR state <> 'ok'
    AND (epoch(minute_start) - max(epoch(minute_start)) FILTER (changed) OVER (PARTITION BY stage, monitor ORDER BY minute_start)) % 3600 = 0
