-- A JSON number, or a string holding one, if it is whole and fits 64 bits.
CASE WHEN regexp_full_match($1->>'$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
      AND TRY_CAST($1->>'$' AS DECIMAL(38, 18)) % 1 = 0
     THEN TRY_CAST(TRY_CAST($1->>'$' AS DECIMAL(38, 18)) AS BIGINT) END
