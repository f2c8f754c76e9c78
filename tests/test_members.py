"""Member field extraction and hashing. All personal data is synthetic."""

import json
from datetime import UTC, datetime

from cohortcast.functions.member_fields import FIELDS, hashed_fields
from cohortcast.operators.members import parse_line_members, extract_row_members
from cohortcast.plans.members import (
    dataset_json_export,
    dataset_members,
    line_validation,
)
from tests.support import device_line, lines, rows, sha


def members(spark, *records) -> list[dict]:
    """Return each record's non-null fields, asserting that it parses the same under ``data`` and at the top level."""

    def parse_fields(json_lines, envelope):
        df = spark.createDataFrame(list(enumerate(json_lines)), "n int, line string")
        parsed_rows = rows(
            parse_line_members(df, envelope=envelope).select("n", *hashed_fields())
        )
        return [
            {name: value for name, value in zip(FIELDS, row[1:]) if value is not None}
            for row in parsed_rows
        ]

    nested = parse_fields([json.dumps({"data": record}) for record in records], "data")
    assert nested == parse_fields(
        [json.dumps(record, ensure_ascii=False) for record in records], None
    )
    return nested


def born(birthdate: str) -> dict:
    return dict(
        zip(
            ("birth_year", "birth_month", "birth_day"),
            map(sha, birthdate.rsplit("-", 2)),
        )
    )


def test_birthdate_is_converted_to_utc_date(spark):
    expected_dates = {
        "1980-03-10T08:15:00Z": "1980-03-10",
        "1980-03-10t08:15:00.123456789z": "1980-03-10",
        "1980-03-10T08:15:00.Z": "1980-03-10",
        "1980-01-01T00:30:00+01:00": "1979-12-31",
        "1980-02-28T23:30:00.5-01:00": "1980-02-29",
        "1980-01-01T00:00:29+00:00:30": "1979-12-31",
        "1980-01-01T06:00:00-18:00": "1980-01-02",
        "1999-12-31T24:00:00Z": "2000-01-01",
        "1999-12-31T23:59:60Z": "1999-12-31",
        "0987-06-05T00:00:00Z": "987-06-05",
        "1582-10-10T00:00:00Z": "1582-10-10",
        "9999-12-31T24:00:00Z": "10000-01-01",
    }
    assert members(
        spark,
        *({"birthdate": timestamp, "birth_year": 1} for timestamp in expected_dates),
    ) == [born(date) for date in expected_dates.values()]


def test_invalid_birthdate_timestamp_falls_back_to_birth_year(spark):
    times = [
        "",
        "T08:15:00",
        " 08:15:00Z",
        "T08:15Z",
        "T08:15:00+0100",
        "T08:15:00+18:01",
        "T24:00:01Z",
        "T08:15:60Z",
    ]
    times += ["T24:00:00.1Z", "T08:15:00.1234567890Z", "T08:15:00Z\n"]
    values = [
        *(f"1980-03-10{time}" for time in times),
        "1981-02-29T00:00:00Z",
        " 1980-03-10T08:15:00Z",
        321,
        None,
    ]
    actual = members(
        spark, *({"birthdate": value, "birth_year": 1975} for value in values)
    )
    assert actual == [{"birth_year": sha("1975")}] * len(values)


def test_birth_year_must_be_an_integer_value(spark):
    actual = members(
        spark,
        *(
            {"birth_year": year}
            for year in (1999, 1999.0, "1999", "1999.0", 1999.5, " 1999", True)
        ),
    )
    assert actual == [{"birth_year": sha("1999")}] * 4 + [{}] * 3


def test_names_are_lowercased_without_further_normalization(spark):
    names = {
        "Ann-Marie": ("ann-marie", "a"),
        " Éva ": (" éva ", " "),
        "ΟΔΥΣΣΕΑΣ": ("οδυσσεας", "ο"),
        "İpek": ("i\u0307pek", "i"),
        "𐐀b": ("𐐨b", "?"),
    }
    actual = members(
        spark, *({"person_name": {"given_name": name}} for name in [*names, ""])
    )
    expected = [
        {"first_name": sha(name), "first_name_initial": sha(initial)}
        for name, initial in names.values()
    ]
    assert actual == [*expected, {"first_name": sha("")}]


def test_extracts_country_gender_and_last_name(spark):
    assert members(
        spark,
        {"iso_3166_1_country": "US", "hl7_gender": {"gender": "male"}},
        {"hl7_gender": {"gender": "female"}, "person_name": {"family_name": "O'Neil"}},
        {"hl7_gender": {"gender": "Male"}, "person_name": {"full_name": "Kim Lee"}},
    ) == [
        {"country": sha("us"), "gender": sha("m")},
        {"gender": sha("f"), "last_name": sha("o'neil")},
        {},
    ]


def test_email_sources_are_coalesced_in_priority_order(spark):
    third = {"sha256_hashed_email": {"value": "C"}}
    second = third | {"hashed_email": {"type": "sha256_email", "value": "B"}}
    actual = members(
        spark,
        second | {"unique_id": {"type": "sha256_email", "value": "A"}},
        second | {"unique_id": {"type": "sha256_email", "value": ""}},
        second | {"unique_id": {"type": "sha256_email", "value": 1}},
        second | {"unique_id": {"type": "sha1_email", "value": "A"}},
        third | {"hashed_email": {"type": "sha1_email", "value": "B"}},
    )
    assert actual == [{"email": value} for value in ("A", "", "B", "B", "C")]


def test_device_id_sources_are_coalesced_in_priority_order(spark):
    fourth = {"apple_idfa": {"value": "D"}}
    third = fourth | {"android_advertising_id": {"value": "C"}}
    second = third | {"mobile_id_unique_identifier": {"value": "B"}}
    records = (
        second | {"unique_id": {"type": kind, "value": "A"}}
        for kind in ("adid", "idfa", None, 7, "cookie")
    )
    assert members(spark, *records, second, third, fourth) == [
        {"maid": value} for value in "AAAABBCD"
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    record = {
        "hl7_gender": "male",
        "iso_3166_1_country": 1,
        "person_name": {"given_name": [], "family_name": "Li"},
    }
    assert members(spark, record, 1, None, [record]) == [
        {"last_name": sha("li")},
        {},
        {},
        {},
    ]


def test_typed_birthdate_ignores_session_time_zone(spark, deployment):
    deployment.add(
        "dataset_rows",
        {"row_no": 0, "birthdate": datetime(1959, 12, 31, 23, 59, 59, 999999, UTC)},
    )
    typed_df = deployment.open().table("dataset_rows")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows(
            extract_row_members(typed_df), "birth_year", "birth_month", "birth_day"
        ) == [("1959", "12", "31")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_export_yields_same_members_as_typed_rows(deployment):
    file_key = {
        "dataset_id": 1,
        "snapshot_id": 2**62 + 1,
        "file_name": 'odd,"row_no":5 é\n.parquet',
    }
    deployment.add(
        "dataset_rows",
        file_key | {"row_no": -1},
        file_key | {"row_no": 4, "hl7_gender": {}, "birth_year": 1970},
        file_key
        | {
            "row_no": 9,
            "birthdate": datetime(1969, 1, 2, 3, 4, 5, 678999, UTC),
            "person_name": {"given_name": 'É"'},
        },
    )
    assert rows(deployment.run(dataset_json_export)) == [
        (*file_key.values(), -1, "{}"),
        (*file_key.values(), 4, '{"birth_year":1970,"hl7_gender":{}}'),
        (
            *file_key.values(),
            9,
            '{"birthdate":"1969-01-02T03:04:05.678Z","person_name":{"given_name":"É\\""}}',
        ),
    ]
    assert rows(deployment.open().store.output("dataset_json_members")) == rows(
        deployment.run(dataset_members)
    )


def test_dropped_lines_are_quarantined(deployment):
    deployment.add(
        "delivery_lines", *lines(1, "a", device_line("x"), "{cut", "null", "")
    )
    assert rows(deployment.run(line_validation)) == [(1, "a", 4, 2, 2, 1)]
    assert rows(deployment.open().store.output("quarantined_lines")) == [
        (1, "a", 1, "{cut"),
        (1, "a", 3, ""),
    ]
