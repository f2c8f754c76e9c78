"""Audience overlap and similarity, based on hashed e-mails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.identifiers import normalize_identifier
from cohortcast.operators.audiences import join_audience_members
from cohortcast.operators.members import UNIFIED_FILE_KEY
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.sources.scratch import materialize

# 32 bands of 4 hashes find 99.98% of the pairs at a similarity of 0.7, with a standard error below 0.045.
_NUM_BANDS = 32
_HASHES_PER_BAND = 4
_NUM_HASHES = _NUM_BANDS * _HASHES_PER_BAND

# Approximate upper bound on the number of audience ids collected into one array for a key.
_BLOCK = 512


def _with_usable_email(members: DataFrame) -> DataFrame:
    return evaluate_once(members, "person", normalize_identifier("email")).filter(
        "person is not null"
    )


def _build_block_pairs(audience_keys: DataFrame, key: str) -> DataFrame:
    """Return each key's audiences as block pairs, ``low`` and ``high``. Most keys have one block, paired with itself."""
    audience_ids = F.sort_array(F.collect_list("audience_id")).alias("low")
    hot_keys = materialize(
        audience_keys.groupBy(key)
        .agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
        .filter("blocks > 1")
    )
    single_blocks = (
        audience_keys.join(hot_keys, key, "left_anti")
        .groupBy(key)
        .agg(audience_ids)
        .filter("size(low) > 1")
    )
    block = F.pmod(F.xxhash64("audience_id"), "blocks").alias("block")
    blocks = materialize(
        audience_keys.join(hot_keys, key)
        .groupBy(key, "blocks", block)
        .agg(audience_ids)
    )
    replicated = blocks.selectExpr(
        key, "low", "explode(sequence(block, blocks - 1)) as block"
    )
    paired = replicated.join(
        blocks.selectExpr(key, "block", "low as high"), [key, "block"]
    )
    return single_blocks.selectExpr("low", "low as high").union(
        paired.select("low", "high")
    )


def count_shared_keys(audience_keys: DataFrame, key: str) -> DataFrame:
    """Return each pair of audiences with a ``key`` in common, and the number of common keys as ``shared``.

    ``audience_keys`` must be deduplicated. Keys with the same set of audiences, such as all e-mails of a file
    sent to several audiences, are aggregated before pairs are generated. The audiences of a hot key are hashed
    into blocks of bounded size, block pairs are spread across tasks, and counts are pre-aggregated before the shuffle.
    """
    num_partitions = int(
        audience_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        _build_block_pairs(audience_keys, key)
        .groupBy("low", "high")
        .agg(F.count("*").alias("keys"))
        .repartition(num_partitions, "low", "high")
        .withColumn("with_itself", F.col("low") == F.col("high"))
        .selectExpr("keys", "with_itself", "high", "explode(low) as one")
        .selectExpr("keys", "with_itself", "one", "explode(high) as other")
        .filter("one < other or not with_itself")
        .groupBy(
            F.least("one", "other").alias("audience_a"),
            F.greatest("one", "other").alias("audience_b"),
        )
        .agg(F.sum("keys").alias("shared"))
    )


def _join_both_audiences(
    pairs: DataFrame, per_audience: DataFrame, column: str
) -> DataFrame:
    """Add ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        values = per_audience.selectExpr(
            f"audience_id as audience_{side}", f"{column} as {column}_{side}"
        )
        pairs = pairs.join(values, f"audience_{side}")
    return pairs


def compute_overlap(files: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact intersection size and Jaccard similarity of audiences that share at least one usable e-mail."""
    audience_members = join_audience_members(
        files, _with_usable_email(members), F.unhex("person").alias("person")
    )
    audience_emails = materialize(
        audience_members.select("audience_id", "person").distinct()
    )
    sizes = prepare_for_skew_join(
        audience_emails.groupBy("audience_id").agg(F.count("*").alias("emails"))
    )
    return _join_both_audiences(
        count_shared_keys(audience_emails, "person"), sizes, "emails"
    ).selectExpr(
        *(
            "audience_a",
            "audience_b",
            "emails_a",
            "emails_b",
            "shared as shared_emails",
        ),
        "shared / (emails_a + emails_b - shared) as jaccard",
    )


def find_similar_audiences(
    files: DataFrame, members: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the audience pairs whose MinHash estimate of Jaccard similarity is at least ``threshold``.

    Each file is reduced to a fixed-size signature before the first shuffle, and an audience's signature is the
    element-wise minimum over its files. Only audiences that match on a whole LSH band are compared, so a single
    e-mail shared by every audience does not cause an all-pairs comparison.
    """

    def build_signature(hash_template: str) -> Column:
        return F.expr(
            f"array({', '.join(f'min({hash_template.format(seed)})' for seed in range(_NUM_HASHES))}) as signature"
        )

    hashed_members = _with_usable_email(members).withColumn(
        "person", F.xxhash64("person")
    )
    per_file = prepare_for_skew_join(
        hashed_members.groupBy(*UNIFIED_FILE_KEY).agg(
            build_signature("xxhash64(person, {})")
        )
    )
    signatures = materialize(
        per_file.join(files, UNIFIED_FILE_KEY)
        .groupBy("audience_id")
        .agg(build_signature("signature[{}]"))
    )
    bands = signatures.selectExpr(
        "*", f"explode(sequence(1, {_NUM_HASHES}, {_HASHES_PER_BAND})) as start"
    ).selectExpr(
        "audience_id",
        f"xxhash64(start, slice(signature, start, {_HASHES_PER_BAND})) as band",
    )
    match_count = (
        "size(filter(signature_a, (value, index) -> value = signature_b[index]))"
    )
    return (
        _join_both_audiences(count_shared_keys(bands, "band"), signatures, "signature")
        .selectExpr(
            "audience_a",
            "audience_b",
            f"{match_count} / {_NUM_HASHES} as approx_jaccard",
        )
        .filter(F.col("approx_jaccard") >= threshold)
    )
