SELECT stage, minute_start, queue_size, growing, not_changing, not_empty, out_of_control
FROM queue_out_of_control JOIN queue_minute_series USING (stage, minute_start)
WHERE full_window
