-- The header codes of a list of field positions.
list_select(['DOBD', 'DOBM', 'DOBY', 'COUNTRY', 'EMAIL', 'FN', 'FI', 'GEN', 'LN', 'MADID'], $1)
