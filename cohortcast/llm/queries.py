"""Queries that apply each corpus operator to a full table and return a compact, auditable result.

The data directory holds ``documents``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings`` as Parquet.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe, pii, secrets
from cohortcast.llm.chat import render_perspectives
from cohortcast.llm.decontamination import BenchmarkIndex
from cohortcast.llm.exact_duplicates import exact_duplicate_groups
from cohortcast.llm.language import fit_language_model, identify_languages
from cohortcast.llm.license_rules import RULES
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.neighbours import NeighbourGraph
from cohortcast.llm.simhash import near_duplicate_groups
from cohortcast.llm.spans import PATTERN, Pattern
from cohortcast.llm.style_tree import extract_main_text
from cohortcast.llm.vector_codes import Codebooks
from cohortcast.operators.skew import join_salted
from cohortcast.session import configure_session
from cohortcast.sources.scratch import materialize

# Every match of these phrases is reported, even when a more specific detection overrides it.
_BASE_PHRASES = ("mit license", "apache license", "general public license")

# DuckDB SQL equivalent of ``find_exact_duplicates``.
EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the language model's 20% holdout split. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of MIT, Apache and GPL mentions."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in _BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "detections.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def render_chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per participant, with loss mask spans as ``start:end``."""
    return render_perspectives(read_table(spark, data_dir, "conversations")).selectExpr(
        "conv_id",
        "perspective",
        "part",
        "n_parts",
        "offset",
        "bigint(size(messages)) as n_turns",
        "text",
        "array_join(transform(mask, span -> concat(span.start, ':', span.end)), ',') as mask",
        "aggregate(mask, 0L, (total, span) -> total + span.end - span.start) as n_trained_chars",
    )


def compute_token_round_trips(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trip = bpe.encode_and_decode(
        "text", bpe.Vocabulary.load(vocabulary_path)
    ).alias("both")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            F.size("both.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("both.ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("both.decoded", 256).alias("decoded_sha256"),
        )
    )


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the boilerplate characters removed using its site's style tree."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, removed="n_template_chars", keep_html=False)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars", "n_template_chars"
    )


def _build_span_report(
    docs: DataFrame,
    spans: Column,
    patterns: Sequence[Pattern],
    kinds: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Report each document's match count per pattern, a digest of those matches, and all spans as ``kind:start:end``."""

    def to_sortable_struct(span: Column) -> Column:
        keys = {
            "kind": F.array_position(F.lit(list(kinds)), span["kind"]),
            "start": span["start"],
            "end": span["end"],
        }
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(keys[name].alias(name) for name in sort_by), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("found", lambda span: span["source"] == PATTERN)
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in patterns),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def detect_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        docs,
        pii.find_personal_data("text"),
        pii.PATTERNS,
        pii.KINDS,
        ("kind", "start", "end"),
    )


def detect_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        docs,
        secrets.find_secrets("text"),
        secrets.PATTERNS,
        secrets.KINDS,
        ("start", "kind", "end"),
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per (document, item) pair."""
    index = BenchmarkIndex(read_table(spark, data_dir, "benchmark"))
    return index.find_leaks(read_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group size, marking the largest id in each group as kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return exact_duplicate_groups(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an eight-byte code, reporting its quantization error and its label's total error."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = Codebooks.fit(embeddings)
    code = F.array_join(
        F.transform("codes", lambda entry: F.format_string("%02x", entry)), ""
    ).alias("code")
    # Wrap the label in a struct to make the join key null-safe.
    encoded = materialize(
        codebooks.encode(embeddings).select(
            "vec_id", code, "error", F.struct("label").alias("group")
        )
    )
    label_errors = encoded.groupBy("group").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return join_salted(encoded, label_errors, "group", "vec_id").select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
