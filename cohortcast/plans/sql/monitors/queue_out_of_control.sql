SELECT stage, minute_start, count(change_5m) OVER last_hour = 60 AS full_window,
       if(full_window, min(queue_size) OVER last_hour, NULL) AS min_size,
       if(full_window, min(change_5m) OVER last_hour, NULL) AS min_change,
       min_change > 0 AS growing, min_change = 0 AS not_changing, min_size > 0 AS not_empty,
       growing OR not_empty AND not_changing AS out_of_control
FROM queue_minute_series
WINDOW last_hour AS (PARTITION BY stage ORDER BY minute_start RANGE INTERVAL 59 MINUTES PRECEDING)
