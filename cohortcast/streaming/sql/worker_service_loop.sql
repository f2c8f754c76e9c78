-- On input that stands still, the service ends where one run of the worker does.
SELECT * FROM worker_end_to_end
