-- The audience members, each also as a list of its ten values.
SELECT *, [birth_day, birth_month, birth_year, country, email, first_name, first_name_initial, gender, last_name, maid] AS member
FROM audience_members
