WITH minutes AS (
    SELECT stage, to_timestamp(epoch_minute(request_time) * 60) AS minute_start,
           count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors
    FROM access_requests WHERE request_time IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT *, sum(errors) OVER (PARTITION BY stage ORDER BY minute_start RANGE INTERVAL 59 MINUTES PRECEDING)::BIGINT AS errors_last_hour,
           errors_last_hour > 0 AS alert
    FROM minutes
)
SELECT *, alert <> lag(alert, 1, false) OVER (PARTITION BY stage ORDER BY minute_start) AS notify FROM hours
