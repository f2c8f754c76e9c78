-- An e-mail hash in lower case, unless it is malformed or a placeholder.
CASE WHEN regexp_full_match($1, '[[:xdigit:]]{64}') THEN nullif(lower($1), sha256('')) END
