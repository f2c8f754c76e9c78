-- Aggregate: the positions, from 1 to 10, at which any member has a value.
list_where(range(1, 11), [
    count($1[1]) > 0, count($1[2]) > 0, count($1[3]) > 0, count($1[4]) > 0, count($1[5]) > 0,
    count($1[6]) > 0, count($1[7]) > 0, count($1[8]) > 0, count($1[9]) > 0, count($1[10]) > 0])
