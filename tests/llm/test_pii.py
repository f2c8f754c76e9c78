"""All personal data is made up for these tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from cohortcast.llm.pii import built_in_model, find_personal_data, redact_personal_data
from cohortcast.llm.pii_examples import generate_pii_examples
from cohortcast.llm.queries import detect_personal_data_spans
from tests.llm.support import (
    LONG_TEXT,
    collect_ordered,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import rows, sha

REDACTIONS = {
    "Écrivez à jo.doe+x@mail.example.org, vite 😀": "Écrivez à <EMAIL>, vite 😀",
    "Ring (415) 555-0132 or 415-555-0199.": "Ring <PHONE> or <PHONE>.",
    "+1 (269) 555-3296 4524132264652877 10.0.0.17": "<PHONE> <CARD> <IP>",
    "SSN 219-09-9999, born on 14 March 1985.": "SSN <NATIONAL_ID>, born on <BIRTH_DATE>.",
    "Ask Dr. Maria Lindqvist at 221 Baker Street today": "Ask Dr. <NAME> at <ADDRESS> today",
    "Pay to DE89 3704 0044 0532 0130 00 please": "Pay to <IBAN> please",
}
PII_FREE_TEXTS = [
    "Version 3.14.1 was released on 2021-03-04 and costs $19.99.",
    "In 1969 some 600,000,000 people watched; see pages 12-14 and order 1234567890.",
    "Licensed under the Apache License, Version 2.0.",
]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_matches(text: str) -> list[str]:
    """Find email, IP, card and phone spans using conventional regexes as a reference."""

    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_predicts_exact_spans_on_held_out_examples():
    examples = generate_pii_examples(500, seed=1)
    predicted = set(
        built_in_model().tag(pa.array([example.text for example in examples]))
    )
    expected = {
        (index, span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_other_numbers(spark):
    texts = [*REDACTIONS, *PII_FREE_TEXTS, LONG_TEXT + "a@b.example"]
    redacted = collect_ordered(
        documents_from_texts(spark, texts), redact_personal_data("text")
    )
    assert redacted == [*REDACTIONS.values(), *PII_FREE_TEXTS, LONG_TEXT + "<EMAIL>"]


def test_report_includes_all_reference_regex_matches(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a",
        "é",
        "😀",
        "@",
        "x.y",
        ".",
        " ",
        "-",
        "+",
        "+1 (20) 3",
        "4567",
        "0255",
        "256",
        "1.2.3",
        "٣",
    ]
    parts.append("4111111111111111")
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = rows(detect_personal_data_spans(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        matches = reference_matches(text)
        assert counts == [
            sum(match.startswith(kind) for match in matches)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha(",".join(matches))
        assert [span for span in spans.split(",") if span in matches] == matches
    assert all(any(row[column] for row in report) for column in range(1, 5))


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 5000}1.2.3.4 x@y.example"
    (spans,) = built_in_model().scan(pa.array([text]))
    assert [span.kind for span in spans if span.source == "pattern"] == ["ip", "email"]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(odd_docs, no_docs):
    is_unchanged = redact_personal_data("text") == F.coalesce("text", F.lit(""))
    result_df = with_conflicting_columns(odd_docs, "kind", "start").select(
        find_personal_data("text"), is_unchanged
    )
    assert rows(result_df) == [([], True)] * odd_docs.count()
    assert no_docs.select(find_personal_data("text")).collect() == []
