WITH hours AS (
    SELECT stage, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM heartbeat_stream GROUP BY stage
), states AS (
    SELECT stage, hour_start, coalesce(heartbeats, 0) AS heartbeats, coalesce(state, 'insufficient_data') AS state
    FROM hours LEFT JOIN heartbeat_stream USING (stage, hour_start)
)
SELECT *, state <> lag(state, 1, 'insufficient_data') OVER (PARTITION BY stage ORDER BY hour_start) AS notify FROM states
