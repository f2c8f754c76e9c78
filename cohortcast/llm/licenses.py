"""Rule-based license detection using only built-in Spark expressions.

Each text is tokenized once. A keyword prefilter selects a few candidate rules and only their regular
expressions are evaluated, so hundreds of rules cost little more than one. A match is then suppressed by any
overlapping match that ranks higher:

1. The higher priority wins: *not licensed under the GPL* suppresses *GPL*.
2. At equal priority the longer match wins, so a span suppresses the spans it contains: *Lesser General
   Public License* is not also reported as GPL.
3. Otherwise the earlier rule wins.

Rows are processed independently, in time linear in the text length and without a shuffle.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import let, with_struct_fields
from cohortcast.llm.license_rules import RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_METADATA_FIELDS = "rule: int, label: string, priority: int, confidence: double"
_RULE_SCHEMA = (
    f"struct<{_RULE_METADATA_FIELDS}, keywords: array<array<string>>, pattern: string>"
)
_DETECTION_SCHEMA = f"struct<start: int, end: int, {_RULE_METADATA_FIELDS}>"
_WHOLE_WORD_TEMPLATE = "(?<![^ ])(?:{})(?![^ ])"


def _build_rules_literal(rules: Sequence[Rule]) -> Column:
    """Build a constant array column of the rules, with patterns restricted to whole-word matches."""
    rows = [
        rule._asdict()
        | {"rule": i, "pattern": _WHOLE_WORD_TEMPLATE.format(rule.pattern)}
        for i, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(rows)), f"array<{_RULE_SCHEMA}>")


def _find_marker_positions(words: Column, marker: str) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, index: F.when(word.contains(marker), index))
    )


def _match_rule(rule: Column, normalised_text: Column) -> Column:
    """Return all matches of one rule.

    Matches are wrapped in angle brackets, which never occur in a word, to find their word offsets.
    """

    def extract_spans(words: Column) -> Column:
        metadata_cols = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        return F.zip_with(
            _find_marker_positions(words, "<"),
            _find_marker_positions(words, ">"),
            lambda first, last: F.struct(
                first.alias("start"), (last + 1).alias("end"), *metadata_cols
            ),
        )

    return let(
        F.split(F.regexp_replace(normalised_text, rule["pattern"], "<$0>"), " "),
        extract_spans,
    )


def _match_all_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the matches of all rules that pass the keyword prefilter, sorted by position."""

    def apply_rules(candidate_rules: Column) -> Column:
        def find_matches(normalised_text: Column) -> Column:
            matching_rules = F.filter(
                candidate_rules,
                lambda rule: F.regexp_like(normalised_text, rule["pattern"]),
            )
            return F.sort_array(
                F.flatten(
                    F.transform(
                        matching_rules, lambda rule: _match_rule(rule, normalised_text)
                    )
                )
            )

        return F.when(
            F.size(candidate_rules) > 0, let(F.array_join(words, " "), find_matches)
        )

    def prefilter_and_match(found_keywords: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda any_of: F.arrays_overlap(any_of, found_keywords),
            )

        return F.when(
            F.size(found_keywords) > 0,
            let(F.filter(_build_rules_literal(rules), has_keywords), apply_rules),
        )

    keywords = sorted(
        {word for rule in rules for any_of in rule.keywords for word in any_of}
    )
    found_keywords = F.array_intersect(
        words, F.from_json(F.lit(json.dumps(keywords)), "array<string>")
    )
    return F.coalesce(
        let(found_keywords, prefilter_and_match),
        F.array().cast(f"array<{_DETECTION_SCHEMA}>"),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Keep the labelled matches that do not overlap a higher-ranked match."""

    def rank(match: Column) -> Column:
        return F.array(match["priority"], match["end"] - match["start"], -match["rule"])

    def filter_matches(search_radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            def suppresses(other: Column) -> Column:
                return (
                    (other["start"] < match["end"])
                    & (match["start"] < other["end"])
                    & (rank(other) > rank(match))
                )

            nearby_matches = F.slice(
                matches,
                F.greatest(index + 1 - search_radius, F.lit(1)),
                2 * search_radius + 1,
            )
            return (match["label"] != "") & ~F.exists(nearby_matches, suppresses)

        return F.filter(matches, should_keep)

    # Each rule starts at most one match per word, so matches further apart in the array than this cannot overlap.
    max_span_length = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(
        max_span_length * F.size(F.array_distinct(matches["rule"])), filter_matches
    )


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``n_words``, all rule ``matches``, and the ``detections`` that remain after resolving overlaps.

    Both arrays are sorted by position. Each entry has zero-based word offsets ``start`` and ``end`` (exclusive),
    the ``rule`` index into ``rules``, and that rule's ``label``, ``priority`` and ``confidence``. A-Z are
    lowercased and non-alphanumeric ASCII characters delimit words, so comment markers and line breaks do not
    prevent a match.

    Texts are not truncated. Null or empty texts have no words and no detections. Duplicate rows are
    preserved, and existing columns with the output names are overwritten.
    """

    def scan_words(words: Column) -> Column:
        def build_result(matches: Column) -> Column:
            fields = {
                "n_words": F.size(words),
                "matches": matches,
                "detections": _resolve_overlaps(matches),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return let(_match_all_rules(words, rules), build_result)

    lowercase_text = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs,
        let(F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0), scan_words),
    )
