SELECT log_id, stage, log_group, logged_at, logger_name, message, stack_trace FROM log_records WHERE level = 'ERROR'
