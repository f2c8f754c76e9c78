SELECT job_id, row_number() OVER (ORDER BY job_id) AS queue_position, payload FROM job_queue QUALIFY queue_position <= 10
