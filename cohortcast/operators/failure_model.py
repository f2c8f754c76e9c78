"""Predict file delivery failures using hierarchically smoothed failure rates.

Files are grouped into a tree by a few features, most predictive first. The model stores the number of
finished and failed files at each node. A file's probability starts from a prior of 0.5 and is updated
towards the failure rate of each node on its path, weighted by that node's sample size. Training is a
single aggregation, and the features have low cardinality, so the model has at most a few hundred rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.outcomes import first_match, is_true
from cohortcast.operators.commands import (
    COMMAND_FILE_KEY,
    DELIVERED,
    FAILED,
    CommandTable,
    with_connection,
)

# Feature -> prior weight: the file count at which a node weighs as much as the estimate from its ancestors.
_FEATURES = {"token_valid": 2, "audience": 20, "size_class": 60, "payload_type": 60}
# Every fifth revision, with all its files, is held out as the test set.
_TEST_SPLIT_MODULUS = 5


def build_file_features(
    commands: CommandTable,
    connections: DataFrame,
    profiles: DataFrame,
    settings: DataFrame,
    audiences: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Return one row per command file with its features, ``label`` and ``split``."""
    audience_lookup = settings.join(
        audiences.selectExpr("audience_id", "true as found"), "audience_id", "left"
    )
    audience_state = first_match(
        {"unset": F.col("audience_id").isNull(), "gone": F.col("found").isNull()},
        "found",
    )
    enriched_commands = (
        with_connection(commands.accepted(), connections)
        .join(profiles.select("profile_id", "token_valid"), "profile_id", "left")
        .join(
            audience_lookup.select("settings_id", "audience_id", "found"),
            "settings_id",
            "left",
        )
        .withColumns(
            {"token_valid": is_true("token_valid"), "audience": audience_state}
        )
    )
    file_sizes = listings.groupBy(*COMMAND_FILE_KEY).agg(
        F.max("size_bytes").alias("size_bytes")
    )
    label = F.when(F.col("status") == FAILED, 1).when(F.col("status") == DELIVERED, 0)
    split = first_match(
        {
            "score": label.isNull(),
            "test": F.col("event_revision") % _TEST_SPLIT_MODULUS == 0,
        },
        "train",
    )
    size_digits = F.coalesce(F.length(F.col("size_bytes").cast("string")), F.lit(0))
    return (
        commands.files(
            "token_valid", "audience", "payload_type", decoded=enriched_commands
        )
        .join(file_sizes, COMMAND_FILE_KEY, "left")
        .withColumn("size_class", size_digits)
        .select(
            *COMMAND_FILE_KEY, split.alias("split"), label.alias("label"), *_FEATURES
        )
    )


def _path() -> list[Column]:
    feature_names = list(_FEATURES)
    return [
        F.concat_ws("/", *feature_names[: depth + 1])
        for depth in range(len(feature_names))
    ]


def train(features: DataFrame) -> DataFrame:
    """Fit the model by counting ``files`` and ``failures`` per ``node`` in the train split."""
    return (
        features.filter("split = 'train'")
        .select(F.explode(F.array(*_path())).alias("node"), "label")
        .groupBy("node")
        .agg(F.count("*").alias("files"), F.sum("label").alias("failures"))
    )


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each file's ``failure_probability``, strictly between 0 and 1."""
    scored, probability = features, F.lit(0.5)
    for node, (feature, prior_weight) in zip(_path(), _FEATURES.items()):
        node_col, files_col, failures_col = (
            f"{feature}_{column}" for column in ("node", "files", "failures")
        )
        counts = F.broadcast(
            model.select("node", "files", "failures").toDF(
                node_col, files_col, failures_col
            )
        )
        scored = scored.join(counts, node == F.col(node_col), "left")
        probability = (F.zeroifnull(failures_col) + prior_weight * probability) / (
            F.zeroifnull(files_col) + prior_weight
        )
    return scored.select(
        *COMMAND_FILE_KEY, "split", "label", probability.alias("failure_probability")
    )
