"""Models that are trained on the earlier part of a snapshot and applied to the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake import schemas
from forgelake.models import (
    bots,
    forecast,
    issue_kinds,
    merge_prediction,
    recommendations,
    segments,
    star_farming,
)
from forgelake.plans.defaults import FORECAST_START, LAST_WEEK_START, TRAINING_CUTOFF
from forgelake.sources.snapshot import Snapshot


def predict_pull_request_merge(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the merge probability of each newly opened pull request."""
    return merge_prediction.predict_merges(
        Snapshot(spark, folder).read(schemas.PULL_REQUEST_DETAIL), cutoff
    )


def forecast_hourly_events(
    spark: SparkSession, folder: str, cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Forecast the hourly volume of the five main event types over a three-day horizon."""
    return forecast.forecast_hourly_events(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), cutoff
    )


def segment_developers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster developers into five behavioural segments."""
    return segments.segment_developers(Snapshot(spark, folder).read(schemas.EVENT_FACT))


def recommend_repos(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new repositories to each developer."""
    return recommendations.recommend_repos(
        Snapshot(spark, folder).read(schemas.EVENT_FACT), cutoff
    )


def detect_bot_accounts(
    spark: SparkSession, folder: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Estimate the probability that each recently active account is a bot."""
    return bots.detect_bots(Snapshot(spark, folder).read(schemas.EVENT_FACT), cutoff)


def classify_issue_titles(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each new issue's category from its title."""
    return issue_kinds.classify_titles(
        Snapshot(spark, folder).read(schemas.ISSUES_DETAIL), cutoff
    )


def detect_star_farming(spark: SparkSession, folder: str) -> DataFrame:
    """Detect groups of accounts that coordinate to star repositories."""
    snapshot = Snapshot(spark, folder)
    return star_farming.star_rings(
        snapshot.read(schemas.EVENT_FACT), snapshot.read(schemas.WATCH_DETAIL)
    )
