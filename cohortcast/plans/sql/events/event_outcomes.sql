-- Each event with its final outcome, settings key and audience.
SELECT r.* REPLACE (
           CASE WHEN outcome <> 'routed' THEN outcome
                WHEN NOT resolved THEN 'no_audience'
                WHEN payload_type = 'connection-created' AND NOT historical_data_enabled THEN 'history_off'
                ELSE 'enqueued' END AS outcome),
       settings_id, audience_id
FROM event_routes r LEFT JOIN settings_resolution USING (revision)
