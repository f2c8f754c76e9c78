import random
import re
import string
from re import _parser

import pytest

from cohortcast.llm.license_rules import RULES, parse_rules
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.queries import detect_licenses
from tests.llm.support import (
    collect_ordered,
    documents_from_texts,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "# Licensed under the Apache\n# License, Version 2.0": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "BSD 3-Clause License or MPL 2.0": ["bsd-3-clause", "mpl-2.0"],
    "This is not licensed under the GPL, but under the ISC license": ["isc"],
    "distributed under the Acme Fair Use License": ["other"],
    "Sous licence MIT. Steht unter der MIT-Lizenz.": ["mit", "mit"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit Lizenz; submit license plates; permit licensed drivers": [],
}


def split_words(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def unfiltered_matches(text: str) -> list[tuple[int, int, int]]:
    normalised = " ".join(split_words(text))
    return sorted(
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalised)
    )


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex. Optional spaces are always included."""
    parts = []
    for opcode, value in pattern:
        if opcode.name == "LITERAL":
            parts.append(chr(value))
        elif opcode.name == "BRANCH":
            parts.append(generate_matching_text(rng.choice(value[1]), rng))
        elif opcode.name == "IN":
            parts.append(generate_matching_text([rng.choice(value)], rng))
        elif opcode.name.endswith("REPEAT"):
            fragment = generate_matching_text(value[2], rng)
            parts.append(
                fragment if fragment == " " else fragment * rng.randint(value[0], 1)
            )
        else:
            parts.append(chr(value[0]) if opcode.name == "RANGE" else "x")
    return "".join(parts)


def test_assigns_most_specific_license_label(spark):
    assert collect_ordered(
        scan_licenses(documents_from_texts(spark, NOTICES)), "detections.label"
    ) == list(NOTICES.values())


def test_every_rule_can_match_and_keyword_prefilter_drops_no_matches(spark):
    rng = random.Random(0)
    patterns = [_parser.parse(rule.pattern) for rule in RULES]
    texts = [
        " -- ".join(generate_matching_text(pattern, rng) for _ in range(repeats))
        for pattern in patterns
        for repeats in (1, 3)
    ]
    matches_per_doc = collect_ordered(
        scan_licenses(documents_from_texts(spark, texts)), "matches"
    )
    actual = [
        sorted((match.start, match.end, match.rule) for match in matches)
        for matches in matches_per_doc
    ]
    assert actual == [unfiltered_matches(text) for text in texts]
    assert {rule for matches in actual for *_, rule in matches} == set(
        range(len(RULES))
    )
    assert len(RULES) > 200


@pytest.mark.parametrize(
    ("high", "low", "labels"),
    [
        ("inner | b | b", "outer | b | a b c", ["inner"]),
        ("inner | b | b\nouter | b | a b c", "", ["outer"]),
        ("right | b | b c\nleft | b | a b", "", ["right"]),
        ("first | b | a b\nsecond | b | a b", "last | c | c", ["first", "last"]),
        ("| a | a b", "silenced | b | b", []),
        ("gated | absent | a b", "", []),
    ],
)
def test_resolves_overlaps_by_priority_then_containment_then_rule_order(
    spark, high, low, labels
):
    rules = parse_rules(high, 2, 1.0) + parse_rules(low, 1, 1.0)
    assert collect_ordered(
        scan_licenses(documents_from_texts(spark, ["a b c"]), rules=rules),
        "detections.label",
    ) == [labels]


def test_large_detection_lists_are_not_truncated(spark):
    (starts,) = collect_ordered(
        scan_licenses(documents_from_texts(spark, ["The MIT License. " * 20_000])),
        "detections.start",
    )
    assert starts == list(range(1, 60_000, 3))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(odd_docs, no_docs):
    scanned_df = scan_licenses(
        with_conflicting_columns(odd_docs, "fields", "matches", "rule")
    )
    assert rows(scanned_df.filter("doc_id < 4 or doc_id = 8"), "n_words") == [
        (0,),
        (0,),
        (0,),
        (300_000,),
    ]
    assert (
        rows(scanned_df, "matches", "detections", "fields")
        == [([], [], "mine")] * odd_docs.count()
    )
    assert scan_licenses(no_docs).collect() == []


def test_report_includes_overridden_base_phrases_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    texts = [
        "É Lesser GENERAL public\nlicense, MIT_license",
        "mit licenses; mİt license; émit license",
        None,
    ]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = detect_licenses(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", physical_plan(report))
    assert rows(report) == [
        (0, 7, 2, 2, 5, "gpl,mit", "gpl,lgpl,mit", 0.85),
        (1, 6, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
