"""Behavioural segmentation of developers by event type distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    isnull,
    lit,
)

from forgelake.functions.events import has_type, all_not_null, row_count
from forgelake.schemas import FORK, ISSUES, PULL_REQUEST, PUSH, WATCH
from forgelake.session import run_concurrently
from forgelake.sources.scratch import Scratch, materialize

MIN_EVENTS = 5
RESTARTS = 4
"""K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept."""

_TYPE_SHARES = {
    "push_share": PUSH,
    "watch_share": WATCH,
    "fork_share": FORK,
    "issue_share": ISSUES,
    "pull_request_share": PULL_REQUEST,
}
SHARES = [*_TYPE_SHARES, "other_share"]


def event_type_shares(facts: DataFrame) -> DataFrame:
    """Return the share of each event type for every account with at least ``MIN_EVENTS`` events."""
    conditions = {
        name: has_type(event_type) for name, event_type in _TYPE_SHARES.items()
    }
    conditions["other_share"] = isnull("type") | ~col("type").isin(
        *_TYPE_SHARES.values()
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    accounts = (
        facts.filter(all_not_null("actor_id"))
        .groupBy("actor_id")
        .agg(row_count(), *shares)
    )
    return accounts.filter(col("event_count") >= MIN_EVENTS).drop("event_count")


def segment_developers(facts: DataFrame, segments: int = 5) -> DataFrame:
    """Return each account's event type distribution and its k-means ``segment``.

    If there are at most ``segments`` distinct distributions, each becomes its own segment.
    """
    spark = facts.sparkSession
    accounts = materialize(event_type_shares(facts))
    features = array_to_vector(array(*SHARES)).alias("features")
    with Scratch(spark) as scratch:
        # Most accounts have few events, so many distributions are identical; deduplicate them into weighted points.
        points = scratch.table(
            accounts.groupBy(SHARES).agg(row_count("accounts")).select("*", features)
        )
        first_points = [list(row) for row in points.select(SHARES).take(segments + 1)]
        if len(first_points) <= segments:
            point_index = array_position(lit(sorted(first_points)), array(*SHARES)) - 1
            return accounts.withColumn("segment", point_index.cast("int"))

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=segments, seed=seed, weightCol="accounts", maxIter=40, tol=1e-3
            ).fit(points)

        best_model = min(
            run_concurrently(spark, fit, range(RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    predictions = best_model.transform(accounts.select("*", features))
    return predictions.select(*accounts.columns, col("prediction").alias("segment"))
