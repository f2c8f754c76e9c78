SELECT event_revision, file_name, line_no, birth_day, birth_month, birth_year, country, email,
       first_name, first_name_initial, gender, last_name, maid
FROM member_birth_fields
JOIN member_name_fields USING (event_revision, file_name, line_no)
JOIN member_identifiers USING (event_revision, file_name, line_no)
