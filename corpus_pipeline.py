"""From raw documents to token ids for training.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve their input columns, including extra ones. Empty input produces empty output, and a very long
text is processed in full by a single task.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe
from cohortcast.llm.decontamination import BenchmarkIndex
from cohortcast.llm.language import fit_language_model, filter_by_language
from cohortcast.llm.pii import redact_personal_data
from cohortcast.llm.queries import is_held_out, read_table
from cohortcast.llm.simhash import drop_near_duplicates
from cohortcast.session import build_session, configure_session
from cohortcast.sources.scratch import materialize, release, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one learned language. Drop texts that are null or have no letters.

    If there are no language labels to train on, the language filter is skipped and only those texts are dropped.
    Duplicate rows are preserved.
    """
    configure_session(spark)
    model = fit_language_model(docs.filter(~is_held_out()))
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of documents linked by similar SimHash fingerprints.

    Duplicate rows form one cluster, as do all null and blank texts.
    """
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all copies of documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return BenchmarkIndex(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``<EMAIL>``, and count ``n_chars`` anew.

    A null text becomes empty, and repeated rows stay repeated.
    """
    configure_session(spark)
    return docs.withColumn("text", redact_personal_data("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and whether they decode back to its text. Null or empty text has no tokens."""
    configure_session(spark)
    ids_and_decoded = bpe.encode_and_decode("text", bpe.Vocabulary.load())
    return docs.withColumn("both", ids_and_decoded).select(
        *("doc_id", "lang", "source", "both.ids"),
        F.size("both.ids").cast("long").alias("n_tokens"),
        (F.col("both.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_documents),
    ("bpe_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result to shared storage.

    Intermediate tables still contain PII, so each is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
