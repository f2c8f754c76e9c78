WITH fits AS (
    SELECT stage, to_timestamp(floor(epoch(minute_start) / 3600) * 3600) AS hour_start, count(*) AS minute_count,
           regr_slope(queue_size, epoch_minute(minute_start) % 60) AS slope,
           regr_intercept(queue_size, epoch_minute(minute_start) % 60) + 60 * slope AS size
    FROM queue_minute_series GROUP BY stage, hour_start HAVING count(*) >= 2
)
SELECT stage, hour_start, minute_count, if(abs(slope) < 1e-9, 0, slope) AS slope_per_minute,
       if(size < 1e-9, 0, size) AS forecast_size,
       CASE WHEN forecast_size = 0 THEN 0 WHEN slope_per_minute < 0 THEN forecast_size / -slope_per_minute END AS minutes_to_empty
FROM fits
