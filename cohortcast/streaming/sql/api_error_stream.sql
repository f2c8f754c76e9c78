SELECT stage, to_timestamp((floor(epoch(request_time) / 300) - earlier) * 300) AS window_start,
       count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors, errors > 0 AS alert
FROM (SELECT *, unnest(range(12)) AS earlier FROM access_requests WHERE request_time IS NOT NULL)
GROUP BY stage, window_start
