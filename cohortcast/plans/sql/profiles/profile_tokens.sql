-- Stored profiles with the state of their token.
SELECT p.*, token_id IS NOT NULL AS token_valid, t.user_id AS token_user_id,
       (audience_id IS NULL) <> (audience_name IS NULL) AS half_audience
FROM stored_profiles p LEFT JOIN live_tokens t ON token_id = lower(hex(token_encrypted))
