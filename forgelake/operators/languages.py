"""Programming language analytics. Most events have no language, so it is inferred from their repository."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    isnull,
    lit,
    rank,
    when,
)

from forgelake.functions.events import (
    developer_count,
    is_star,
    all_not_null,
    latest_non_null,
    repo_count,
    row_count,
)
from forgelake.functions.json_values import with_parsed_json
from forgelake.functions.times import DASHBOARD_ZONE, local_day
from forgelake.operators.dashboard import LEADERBOARD_SIZE
from forgelake.operators.skew import lookup_join, top_per_group
from forgelake.operators.timeline import Timeline

STORED, RAW, REPO = "stored", "raw", "repo"

# JSON paths of language fields that are not extracted during a load, in order of precedence.
_RAW_LANGUAGE_PATHS = (
    "payload.pull_request.base.repo.language",
    "payload.forkee.language",
)


def fill_language(facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Fill missing languages in ``facts`` and record each value's origin in ``language_source``.

    Uses the event's raw JSON first, then forward-fills the latest language stored on an earlier event of the
    same repository. Filled values are never propagated, even when the function is rerun on its own output.
    """
    if "language_source" not in facts.columns:
        facts = facts.withColumn("language_source", lit(None).cast("string"))
    source = coalesce("language_source", lit(STORED))
    stored_language = when(source == STORED, col("language"))

    history = facts.filter(all_not_null("repo_id")).select(
        "repo_id", "created_at", "id", stored_language.alias(STORED)
    )
    forward_filled = (
        Timeline.of(history, ["repo_id"], ["created_at", "id"])
        .with_previous(REPO, col(STORED))
        .rows
    )
    repo_fallbacks = forward_filled.filter(isnull(STORED) & all_not_null(REPO)).select(
        "id", REPO
    )

    parsed, event = with_parsed_json(raw, "raw_event")
    payload_language = coalesce(
        *(event[path].strict_text() for path in _RAW_LANGUAGE_PATHS)
    )
    raw_fallbacks = parsed.select("id", payload_language.alias(RAW)).filter(
        all_not_null(RAW)
    )
    # Keep the value from a previous run if the raw row has since been purged.
    raw_language = coalesce(RAW, when(source == RAW, col("language")))

    candidates = {STORED: stored_language, RAW: raw_language, REPO: col(REPO)}
    filled_columns = {
        "language": coalesce(*candidates.values()),
        "language_source": coalesce(
            *(when(value.isNotNull(), name) for name, value in candidates.items())
        ),
    }
    return (
        facts.join(repo_fallbacks, "id", "left")
        .join(raw_fallbacks, "id", "left")
        .withColumns(filled_columns)
        .select(facts.columns)
    )


def repo_languages(facts: DataFrame) -> DataFrame:
    """Return the latest non-null ``language`` for each repository."""
    events_with_language = facts.filter(all_not_null("repo_id", "language"))
    return events_with_language.groupBy("repo_id").agg(
        latest_non_null("language").alias("language")
    )


def daily_trend(facts: DataFrame, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Aggregate activity per language and day, with each language's daily event share and rank."""
    events = facts.select(
        "id", "repo_id", "actor_id", "language", local_day(zone=zone).alias("day")
    )
    events_without_language = events.filter(
        isnull("language") & all_not_null("repo_id")
    ).drop("language")
    day_window = Window.partitionBy("day")
    return (
        events.filter(all_not_null("language"))
        .unionByName(
            lookup_join(events_without_language, repo_languages(facts), ["repo_id"])
        )
        .groupBy("day", "language")
        .agg(row_count(), developer_count(), repo_count())
        .withColumn(
            "event_share", col("event_count") / F.sum("event_count").over(day_window)
        )
        .withColumn("day_rank", rank().over(day_window.orderBy(desc("event_count"))))
    )


def top_repos(facts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top repositories per language by stargazer count, using each repository's latest language."""
    stargazer_count = count_distinct(when(is_star(), col("actor_id"))).alias(
        "stargazer_count"
    )
    activity = (
        facts.filter(all_not_null("repo_id"))
        .groupBy("repo_id")
        .agg(stargazer_count, row_count())
    )
    repos = activity.join(repo_languages(facts), "repo_id")
    ranked = top_per_group(
        repos,
        ["language"],
        [desc("stargazer_count"), desc("event_count"), "repo_id"],
        size,
    )
    return ranked.select(
        "language", "position", "repo_id", "stargazer_count", "event_count"
    )
