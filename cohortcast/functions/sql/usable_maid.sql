-- A device id in lower case, unless it is malformed or a placeholder.
CASE WHEN regexp_full_match($1, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
     THEN nullif(lower($1), '00000000-0000-0000-0000-000000000000') END
