-- A text as JSON in which the last of repeated keys wins; null unless it is strict JSON.
-- DuckDB itself would let trailing commas, NaN and Infinity pass.
CASE WHEN json_valid($1)
      AND NOT regexp_matches(regexp_replace($1, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
     THEN $1::JSON::VARIANT::JSON END
