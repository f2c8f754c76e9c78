-- Lower case including the two rules that DuckDB's letter-by-letter mapping lacks: final sigma and dotted I.
lower(replace(
    regexp_replace($1, '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}''.:]*)Σ([\p{Mn}''.:]*($|[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}''.:]))', '\1ς\2', 'g'),
    'İ', 'i' || chr(775)))
