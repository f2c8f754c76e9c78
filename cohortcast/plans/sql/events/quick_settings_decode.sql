SELECT * REPLACE (coalesce(historical_data_enabled, false) AS historical_data_enabled) FROM quick_settings_members
