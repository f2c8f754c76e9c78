"""Tests for the data shuffled during identity resolution. Email hashes and device IDs are synthetic."""

from cohortcast.operators import identities
from tests.support import rows

LOW, HIGH, LONE = (digits * 32 for digits in ("7f", "80", "00"))
SHARED, STRAY = (f"{digit * 8}-0000-1111-2222-abcdef012345" for digit in "0f")
FILE_COLUMN_EXPRS = [
    "1L as source_id",
    "0L as source_snapshot",
    "file_name",
    "'subscription' as source",
]


def members(spark, **files: list[tuple]):
    records = [
        (name, row_no, *pair)
        for name, pairs in files.items()
        for row_no, pair in enumerate(pairs)
    ]
    df = spark.createDataFrame(
        records, "file_name string, source_no long, email string, maid string"
    )
    return df.selectExpr(*FILE_COLUMN_EXPRS, "source_no", "email", "maid")


def spy_on_first_arguments(monkeypatch, name: str) -> list:
    captured_dfs = []
    original = getattr(identities, name)
    monkeypatch.setattr(
        identities,
        name,
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    return captured_dfs


def test_connected_components_receives_only_valid_binary_encoded_edges(
    spark, monkeypatch
):
    captured_dfs = spy_on_first_arguments(monkeypatch, "connected_components")
    pairs = [
        (HIGH, SHARED),
        (LOW.upper(), SHARED.upper()),
        (LOW, SHARED),
        (LOW, None),
        (None, SHARED),
    ]
    pairs += [(LONE, None), (LONE, "malformed"), (None, STRAY), (None, None)]
    assert rows(identities.identity_clusters(members(spark, a=pairs))) == [
        (f"email:{LONE}", f"email:{LONE}", 1),
        *(
            (identifier, f"email:{LOW}", 3)
            for identifier in (f"email:{LOW}", f"email:{HIGH}", f"maid:{SHARED}")
        ),
        (f"maid:{STRAY}", f"maid:{STRAY}", 1),
    ]
    assert [(len(a), len(b)) for a, b in captured_dfs[0].collect()] == [(33, 17)] * 2


def test_redelivered_file_is_joined_once_per_audience_and_counted_per_delivery(
    spark, monkeypatch
):
    captured_dfs = spy_on_first_arguments(monkeypatch, "join_optional")
    members_df = members(
        spark,
        a=[(LOW, None), (LONE, None), (None, None)],
        b=[(None, SHARED)],
        unsent=[(LOW, SHARED)],
    )
    deliveries_df = spark.createDataFrame(
        [("x", "a")] * 50 + [("y", "b")], "audience_id string, file_name string"
    )
    reach_df = identities.compute_identity_reach(
        deliveries_df.selectExpr("audience_id", *FILE_COLUMN_EXPRS), members_df
    )
    assert rows(reach_df) == [("x", 150, 50, 2, 1), ("y", 1, 0, 1, 0)]
    assert captured_dfs[0].count() == 4
