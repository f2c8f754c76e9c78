"""Tests for secret detection. All credentials are synthetic."""

import random
import re

import pyarrow as pa

from cohortcast.llm.queries import detect_secret_spans
from cohortcast.llm.secret_examples import generate_secret_examples
from cohortcast.llm.secrets import built_in_model, find_secrets
from cohortcast.llm.synthetic import TextGenerator
from tests.llm.support import LONG_TEXT, documents_from_texts, with_conflicting_columns
from tests.support import rows, sha

KINDS = ("assign", "access", "hex")


def extract_tagged_spans(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for _, span in built_in_model().tag(pa.array([text]))
    ]


def reference_matches(text: str) -> list[str]:
    """Find credential assignments, access keys and hex strings using conventional regexes as a reference."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        (assignment_pattern, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]


def test_predicts_exact_spans_on_held_out_examples():
    examples = generate_secret_examples(500, seed=1)
    predicted = set(
        built_in_model().tag(pa.array([example.text for example in examples]))
    )
    expected = {
        (index, span)
        for index, example in enumerate(examples)
        for span in example.spans
    }
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


def test_tagging_uses_token_shape_neighbouring_words_and_file_context():
    fill_template = TextGenerator(7).fill
    github_token = fill_template("ghp_*{36}")
    digest = fill_template("&{40}")
    pem_body = fill_template("?{64}\n?{64}\n?{30}==")
    assert extract_tagged_spans(f"{LONG_TEXT}é 😀 {github_token}, then stop") == [
        github_token
    ]
    assert (
        extract_tagged_spans(
            "call getAccessTokenFromEnvironment on mail8.example.com in utf8"
        )
        == []
    )
    assert extract_tagged_spans(f"commit: {digest}\nauth_token: {digest}") == [digest]
    assert extract_tagged_spans('password = os.environ["DB_PASSWORD"]') == []
    assert extract_tagged_spans(
        f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----"
    ) == [pem_body]
    assert (
        extract_tagged_spans(
            f"-----BEGIN CERTIFICATE-----\n{pem_body}\n-----END CERTIFICATE-----"
        )
        == []
    )


def test_report_includes_all_reference_regex_matches(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Token", "api_KEY", "ſecret", "=", ": ", '"', " ", "é", "😀", "\n"]
    parts += ["AKIA", "ABCD1234", "ABCD1234EFGH5678", "0123456789ab", "abc"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = rows(detect_secret_spans(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        matches = reference_matches(text)
        assert counts == [
            sum(match.startswith(kind) for match in matches) for kind in KINDS
        ]
        assert digest == sha(",".join(matches))
        assert [span for span in spans.split(",") if span.startswith(KINDS)] == matches
    assert all(any(row[column] for row in report) for column in range(1, 4))


def test_model_flags_only_sample_documents_with_injected_secrets(spark, sample_dir):
    report = detect_secret_spans(spark, str(sample_dir)).selectExpr(
        "n_assign + n_access + n_hex > 0", "spans like '%secret%'"
    )
    assert set(rows(report)) == {(False, False), (True, True)}


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(odd_docs, no_docs):
    assert (
        rows(
            with_conflicting_columns(odd_docs, "kind", "start").select(
                find_secrets("text")
            )
        )
        == [([],)] * odd_docs.count()
    )
    assert no_docs.select(find_secrets("text")).collect() == []
