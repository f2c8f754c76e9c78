SELECT dataset_id, snapshot_id, file_name, row_no,
       json_strip_nulls(to_json(struct_pack(
           birthdate := strftime(make_timestamp(epoch_us(birthdate)), '%Y-%m-%dT%H:%M:%S.%gZ'),
           birth_year, iso_3166_1_country, hl7_gender, person_name, unique_id, hashed_email, sha256_hashed_email,
           mobile_id_unique_identifier, android_advertising_id, apple_idfa)))::VARCHAR AS line
FROM dataset_rows
