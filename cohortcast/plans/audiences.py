"""Jobs that analyze audience membership, reach, overlap and identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import audiences, identifier_audit, identities, overlap
from cohortcast.operators.batches import BATCH_SIZE
from cohortcast.operators.members import UNIFIED_FILE_KEY, union_members
from cohortcast.plans.delivery import stage_payloads
from cohortcast.sources.scratch import cached, materialize
from cohortcast.workspace import Source, Workspace


def _content(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return workspace.all_lines(), workspace.all_records()


def _files(workspace: Workspace, records: DataFrame) -> DataFrame:
    settings, connections = workspace.tables("delivery_settings", "dataset_connections")
    return materialize(
        audiences.resolve_audience_files(
            workspace.commands(), settings, connections, records
        )
    )


def _load_files_and_members(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace.of(spark, source)
    lines, records = _content(workspace)
    return _files(workspace, records), union_members(lines, records)


def audience_members(spark: SparkSession, source: Source) -> DataFrame:
    """Write every audience's hashed members, each with its origin, to ``audience_members``."""
    workspace = Workspace.of(spark, source)
    return workspace.store.replace(
        "audience_members",
        audiences.build_member_table(*_load_files_and_members(spark, workspace)),
    )


def audience_field_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per audience, the members that have each of the ten match fields populated."""
    return audiences.compute_field_coverage(*_load_files_and_members(spark, source))


def audience_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact distinct counts of members, emails and devices per audience."""
    return audiences.reach(*_load_files_and_members(spark, source))


def audience_reach_approx(
    spark: SparkSession,
    source: Source,
    *,
    refresh: bool = True,
    since_revision: int | None = None,
) -> DataFrame:
    """Estimate distinct emails and devices per audience and overall, using one small sketch per delivery.

    Sketches are persisted in the ``reach_sketches`` state table. With ``since_revision``, only deliveries at or after
    that revision are sketched and upserted. With ``refresh=False``, stored sketches are used without reading members.
    """
    workspace = Workspace.of(spark, source)
    if refresh or workspace.table("reach_sketches") is None:
        lines, records = _content(workspace)
        files = _files(workspace, records)
        if since_revision is None:
            sketches = audiences.reach_sketches(files, union_members(lines, records))
            workspace.store.commit(replace={"reach_sketches": sketches})
        else:
            files, lines = (
                frame.filter(f"event_revision >= {since_revision}")
                for frame in (files, lines)
            )
            sketches = materialize(
                audiences.reach_sketches(files, union_members(lines, records))
            )
            workspace.store.commit(upsert={"reach_sketches": sketches})
    return audiences.estimate_reach(workspace.table("reach_sketches"))


def audience_new_members(spark: SparkSession, source: Source) -> DataFrame:
    """Append the members that each delivery adds to its audience to ``new_members``, and report audience growth."""
    workspace = Workspace.of(spark, source)
    # Cache instead of materializing because these members are not hashed yet. The report is computed inside the block.
    with cached(
        audiences.distinct_members(*_load_files_and_members(spark, workspace))
    ) as distinct_members:
        first_deliveries = audiences.get_first_deliveries(distinct_members)
        workspace.store.append("new_members", first_deliveries)
        return audiences.compute_audience_growth(distinct_members, first_deliveries)


def audience_regrouped_batches(
    spark: SparkSession, source: Source, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write each audience's full member list to ``regrouped_payloads``, batched into as few requests as possible."""
    workspace = Workspace.of(spark, source)
    lines, records = _content(workspace)
    # Cache the members to parse them only once: they are used both for per-file counts and to build the batches.
    with cached(union_members(lines, records)) as members:
        member_counts = members.groupBy(*UNIFIED_FILE_KEY).agg(
            F.count("*").alias("size")
        )
        file_offsets = materialize(
            audiences.with_file_offsets(_files(workspace, records), member_counts)
        )
        batches = audiences.regrouped_payloads(file_offsets, members, batch_size)
        payloads = stage_payloads(workspace, "regrouped_payloads", batches)
    return (
        workspace.store.replace("regrouped_payloads", payloads)
        .join(
            audiences.get_batch_revision_ranges(file_offsets, batch_size),
            ["audience_id", "batch_no"],
        )
        .select(
            "audience_id",
            "batch_no",
            "member_count",
            "first_revision",
            "last_revision",
            "schema_codes",
            "rows_sha256",
        )
    )


def audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the people shared by each pair of overlapping audiences, matched by hashed email."""
    return overlap.compute_overlap(*_load_files_and_members(spark, source))


def similar_audiences_approx(
    spark: SparkSession, source: Source, *, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of near-duplicate audiences, which compete for the same people."""
    return overlap.find_similar_audiences(
        *_load_files_and_members(spark, source), threshold
    )


def audience_identity_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count each audience's total and exclusive identities after linking emails and devices."""
    return identities.compute_identity_reach(*_load_files_and_members(spark, source))


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster email hashes and device ids into identities when records link them directly or transitively."""
    return identities.identity_clusters(
        union_members(*_content(Workspace.of(spark, source)))
    )


def identifier_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Grade the quality of the email hashes and device ids in each subscription delivery and each dataset."""
    return identifier_audit.identifier_quality(
        union_members(*_content(Workspace.of(spark, source)))
    )


def frequent_identifiers_approx(
    spark: SparkSession, source: Source, *, rarity: int = 1000
) -> DataFrame:
    """Find email hashes and device ids with a frequency above ``1 / rarity``, which indicates placeholder values."""
    return identifier_audit.find_frequent_identifiers(
        union_members(*_content(Workspace.of(spark, source))), rarity
    )
