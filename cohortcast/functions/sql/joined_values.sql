-- A list of values joined by commas, nulls becoming empty text.
array_to_string(list_transform($1, lambda value: coalesce(value, '')), ',')
