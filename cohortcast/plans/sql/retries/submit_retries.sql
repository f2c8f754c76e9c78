SELECT event_revision, file_name, payload FROM retry_whole_deliveries
