-- The layout changes what is read, and nothing that is sent.
SELECT * FROM queue_worker_stream
