import json
import random

import pytest

from cohortcast.plans.audiences import audience_regrouped_batches
from cohortcast.plans.batches import batch_assignment, batch_payloads
from tests.support import (
    make_command,
    delivery_event,
    device_line,
    final_plan,
    lines,
    rows,
    sha,
)


def payloads(deployment, **options) -> list[dict]:
    batch_rows = rows(
        deployment.run(batch_payloads, **options), "file_name", "batch_no", "payload"
    )
    return [json.loads(payload) for _, _, payload in batch_rows]


def test_payload_schema_is_union_of_member_fields_in_header_order(deployment):
    first = {
        "birthdate": "1980-03-10T00:00:00Z",
        "person_name": {"given_name": "Jo"},
        "apple_idfa": {"value": "d"},
    }
    second = {
        "iso_3166_1_country": "CA",
        "sha256_hashed_email": {"value": "e"},
        "hl7_gender": {"gender": "female"},
        "person_name": {"family_name": "Ng"},
    }
    deployment.add(
        "delivery_lines",
        *lines(
            1,
            "a",
            *(json.dumps({"data": record}) for record in (first, second, second)),
        ),
    )
    assert payloads(deployment, batch_size=2) == [
        {
            "schema": [
                "DOBD",
                "DOBM",
                "DOBY",
                "COUNTRY",
                "EMAIL",
                "FN",
                "FI",
                "GEN",
                "LN",
                "MADID",
            ],
            "data": [
                [
                    sha("10"),
                    sha("03"),
                    sha("1980"),
                    "",
                    "",
                    sha("jo"),
                    sha("j"),
                    "",
                    "",
                    "d",
                ],
                ["", "", "", sha("ca"), "e", "", "", sha("f"), sha("ng"), ""],
            ],
        },
        {
            "schema": ["COUNTRY", "EMAIL", "GEN", "LN"],
            "data": [[sha("ca"), "e", sha("f"), sha("ng")]],
        },
    ]


def test_keeps_empty_members_and_drops_malformed_lines(deployment):
    deployment.add(
        "delivery_lines", *lines(1, "a", "1", "{", "[]"), *lines(1, "b", "{")
    )
    assert rows(deployment.run(batch_payloads), "payload") == [
        ('{"schema":[],"data":[[],[]]}',)
    ]


@pytest.mark.parametrize("batch_size", [7, 10_000])
def test_batches_preserve_line_order_across_blocks_and_gaps(deployment, batch_size):
    rng = random.Random(2)
    line_nos = sorted({*range(21_000), *rng.sample(range(-(10**12), 10**12), 50)})
    texts = {
        line_no: "{" if rng.random() < 0.02 else device_line(str(line_no))
        for line_no in line_nos
    }
    file_key = {"event_revision": 1, "file_name": "a"}
    for part in range(3):
        deployment.add(
            "delivery_lines",
            *(
                file_key | {"line_no": n, "line": texts[n]}
                for n in line_nos[part::3][::-1]
            ),
        )
    valid_line_nos = [line_no for line_no in line_nos if texts[line_no] != "{"]

    expected = [
        [[str(n)] for n in valid_line_nos[i : i + batch_size]]
        for i in range(0, len(valid_line_nos), batch_size)
    ]
    assert [
        payload["data"] for payload in payloads(deployment, batch_size=batch_size)
    ] == expected
    assignment_df = deployment.run(batch_assignment, batch_size=batch_size)
    assert rows(assignment_df.drop(*file_key)) == [
        (n, i, *divmod(i, batch_size)) for i, n in enumerate(valid_line_nos)
    ]


def test_lines_are_parsed_once_and_never_broadcast(spark, sample_dir):
    result_df = batch_payloads(spark, str(sample_dir))
    result_df.collect()
    plan = final_plan(result_df)
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert not any(
        operator in plan for operator in ("Broadcast", "SinglePartition", "Python")
    )


def test_regrouped_batches_span_files_in_order(deployment):
    deployment.add_customer()
    sizes = {(1, "b"): 4, (1, "B"): 1, (1, "é"): 0, (2, "a"): 9, (3, "a"): 2}
    for revision in (1, 2, 3):
        file_statuses = {
            file: "pending"
            for file_revision, file in sizes
            if file_revision == revision
        }
        deployment.add(
            "delivery_commands", make_command(delivery_event(revision), file_statuses)
        )
    for (revision, file), size in sizes.items():
        texts = (device_line(f"{revision}{file}{n}") for n in range(size))
        deployment.add("delivery_lines", *lines(revision, file, "{", *texts))
    devices = [
        f"{revision}{file}{n}"
        for (revision, file), size in sorted(sizes.items())
        for n in range(size)
    ]

    batches = [devices[start : start + 3] for start in range(0, len(devices), 3)]
    assert rows(deployment.run(audience_regrouped_batches, batch_size=3)) == [
        (
            "aud-s",
            batch_no,
            len(batch),
            int(batch[0][0]),
            int(batch[-1][0]),
            "MADID",
            sha("\n".join(batch)),
        )
        for batch_no, batch in enumerate(batches)
    ]
