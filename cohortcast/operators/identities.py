"""Identity resolution: cluster the e-mail hashes and device ids that records link directly or transitively.

Resolution shuffles and stores each identifier many times, so identifiers are packed into binary: a field tag followed
by the hex-decoded value. Only identifiers linked to another one go through the connected components algorithm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.identifiers import normalize_identifier
from cohortcast.functions.member_fields import IDENTIFIER_FIELDS
from cohortcast.functions.outcomes import fill_null_counts
from cohortcast.operators.audiences import join_audience_members
from cohortcast.operators.components import connected_components
from cohortcast.operators.members import UNIFIED_FILE_KEY
from cohortcast.operators.skew import join_optional, with_group_aggregates
from cohortcast.sources.scratch import materialize

# These tags give packed identifiers the same sort order as their string forms.
_IDENTIFIER_TAGS = {"email": b"e", "maid": b"m"}


def _pack_identifiers() -> list[Column]:
    """Pack usable identifiers into binary. Placeholders would link unrelated people, so they become null."""
    return [
        F.concat(
            F.lit(_IDENTIFIER_TAGS[field]),
            F.unhex(F.replace(normalize_identifier(field), F.lit("-"))),
        ).alias(field)
        for field in IDENTIFIER_FIELDS
    ]


def _spelled(name: str) -> Column:
    """Decode a packed identifier column to a lowercase ``field:value`` string."""
    hex_digits = F.lower(F.hex(F.substr(name, F.lit(2))))
    maid = F.regexp_replace(
        hex_digits, r"\A(.{8})(.{4})(.{4})(.{4})", "maid:$1-$2-$3-$4-"
    )
    is_email = F.substring(name, 1, 1) == F.lit(_IDENTIFIER_TAGS["email"])
    return (
        F.when(is_email, F.concat(F.lit("email:"), hex_digits))
        .otherwise(maid)
        .alias(name)
    )


def _resolve_identities(pairs: DataFrame) -> DataFrame:
    """Map each linked ``identifier`` to its ``identity``. Unlinked ones are omitted; each is its own identity."""
    return connected_components(pairs.dropna().toDF("a", "b")).toDF(
        "identifier", "identity"
    )


def identity_clusters(members: DataFrame) -> DataFrame:
    """Return each distinct identifier with its cluster id (the cluster's minimum identifier) and cluster size."""
    pairs = materialize(members.select(*_pack_identifiers()).distinct())
    identity_map = materialize(_resolve_identities(pairs))
    clusters = with_group_aggregates(
        identity_map,
        ["identity"],
        "identifier",
        cluster_id=(F.min, F.col("identifier")),
        cluster_size=(F.sum, F.lit(1)),
    ).drop("identity")
    unpaired = pairs.filter("isnull(email) != isnull(maid)").select(
        F.coalesce(*IDENTIFIER_FIELDS).alias("identifier")
    )
    singletons = unpaired.join(identity_map, "identifier", "left_anti").selectExpr(
        "identifier", "identifier as cluster_id", "1L"
    )
    return clusters.union(singletons).select(
        _spelled("identifier"), _spelled("cluster_id"), "cluster_size"
    )


def compute_identity_reach(files: DataFrame, members: DataFrame) -> DataFrame:
    """Count each audience's distinct identities and how many of them are exclusive to it.

    Each file is joined once per audience and weighted by the number of times it was sent there.
    """
    packed_members = materialize(
        members.select(*UNIFIED_FILE_KEY, "source_no", *_pack_identifiers())
    )
    file_weights = files.groupBy("audience_id", *UNIFIED_FILE_KEY).agg(
        F.count("*").alias("uses")
    )
    audience_members = join_audience_members(
        file_weights,
        packed_members,
        "source_no",
        F.coalesce(*IDENTIFIER_FIELDS).alias("identifier"),
    )
    identity_map = _resolve_identities(
        packed_members.select(*IDENTIFIER_FIELDS).distinct()
    )
    resolved = join_optional(audience_members, identity_map, "identifier", "source_no")
    identity = F.coalesce("identity", "identifier").alias("identity")
    audience_identities = materialize(
        resolved.groupBy("audience_id", identity).agg(F.sum("uses").alias("count"))
    )
    exclusive_counts = (
        audience_identities.filter("identity is not null")
        .groupBy("identity")
        .agg(F.min("audience_id").alias("audience_id"), F.count("*").alias("audiences"))
        .groupBy("audience_id")
        .agg(F.count_if(F.col("audiences") == 1).alias("exclusive_identities"))
    )
    sizes = audience_identities.groupBy("audience_id").agg(
        F.sum("count").alias("member_count"),
        F.expr("sum(if(identity is null, count, 0)) as unidentified_members"),
        F.count("identity").alias("identity_count"),
    )
    return sizes.join(exclusive_counts, "audience_id", "left").select(
        *sizes.columns, *fill_null_counts("exclusive_identities")
    )
