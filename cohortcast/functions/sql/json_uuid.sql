-- A JSON string that is a UUID, in lower case.
CASE WHEN regexp_full_match($1->>'$', '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') THEN lower($1->>'$') END
