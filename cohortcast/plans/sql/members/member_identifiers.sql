WITH offers AS (
    SELECT *, json_string(data->'$.unique_id.type') AS id_type, json_string(data->'$.unique_id.value') AS id_value,
        list_filter([
            {source: 'unique_id', value: if(id_type = 'sha256_email', id_value, NULL)},
            {source: 'hashed_email',
             value: if((data->>'$.hashed_email.type') = 'sha256_email', json_string(data->'$.hashed_email.value'), NULL)},
            {source: 'sha256_hashed_email', value: json_string(data->'$.sha256_hashed_email.value')}
        ], lambda offer: offer.value IS NOT NULL)[1] AS best_email,
        list_filter([
            {source: 'unique_id', value: if(coalesce(id_type, 'adid') IN ('adid', 'idfa'), id_value, NULL)},
            {source: 'mobile_id_unique_identifier', value: json_string(data->'$.mobile_id_unique_identifier.value')},
            {source: 'android_advertising_id', value: json_string(data->'$.android_advertising_id.value')},
            {source: 'apple_idfa', value: json_string(data->'$.apple_idfa.value')}
        ], lambda offer: offer.value IS NOT NULL)[1] AS best_maid
    FROM parsed_lines WHERE kept
)
SELECT event_revision, file_name, line_no,
       best_email.value AS email, best_email.source AS email_source,
       best_maid.value AS maid, best_maid.source AS maid_source
FROM offers
