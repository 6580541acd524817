"""Classify issues by title, training on the issues whose labels specify a kind."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from forgelake.functions.events import earliest_value, all_not_null
from forgelake.functions.times import timestamp_or_now
from forgelake.operators.issues import with_label_names
from forgelake.operators.skew import lookup_join
from forgelake.sources.scratch import Scratch, materialize

KINDS = ["bug", "enhancement", "question", "documentation"]

# Chinese is written without spaces, so each of its characters counts as a word.
_WORD = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _first_seen_issues(issues: DataFrame) -> DataFrame:
    """Return each issue's earliest record, with its title's ``words`` and its kind if its labels match exactly one."""
    earliest = (
        issues.filter(all_not_null("issue_id"))
        .groupBy("issue_id")
        .agg(
            earliest_value(
                struct("created_at", "issue_title", "labels"), "event_id"
            ).alias("first")
        )
        .select("issue_id", "first.*")
    )
    title = lower(coalesce("issue_title", lit("")))
    kinds = array_intersect(
        transform("label_names", lambda name: lower(name)), lit(KINDS)
    )
    return with_label_names(earliest).select(
        "issue_id",
        "created_at",
        array_distinct(regexp_extract_all(title, lit(_WORD), 0)).alias("words"),
        when(array_size(kinds) == 1, get(kinds, 0)).alias("labelled_kind"),
    )


def classify_titles(issues: DataFrame, cutoff: datetime) -> DataFrame:
    """Train naive Bayes on the labelled issues before ``cutoff``, and predict the kind of all later ones.

    The model is a table with the counts of every word, however rare, so no vocabulary has to fit in memory.
    A title without a known word gets the most frequent kind.
    """
    is_new = col("created_at") >= timestamp_or_now(cutoff)
    count_exprs = [count_if(col("labelled_kind") == kind).alias(kind) for kind in KINDS]
    word = explode("words").alias("word")
    with Scratch(issues.sparkSession) as scratch:
        tokenized = scratch.table(_first_seen_issues(issues))
        train_df = tokenized.filter(~is_new & all_not_null("labelled_kind"))
        class_counts = train_df.agg(*count_exprs).first()
        word_counts = scratch.table(
            train_df.select("labelled_kind", word).groupBy("word").agg(*count_exprs)
        )
        smoothed_totals = word_counts.agg(
            *(F.sum(col(kind) + 1).alias(kind) for kind in KINDS)
        ).first()

        likelihoods = (
            F.sum(_fixed_point_log((col(kind) + 1) / smoothed_totals[kind])).alias(kind)
            for kind in KINDS
        )
        known_words = lookup_join(
            tokenized.filter(is_new).select("issue_id", word), word_counts, ["word"]
        )
        scored = tokenized.filter(is_new).join(
            known_words.groupBy("issue_id").agg(*likelihoods), "issue_id", "left"
        )
        kinds = sorted(kind for kind in KINDS if class_counts[kind]) or KINDS[:1]
        scores = array(
            *(
                _fixed_point_log(lit(class_counts[kind] + 1)) + zeroifnull(kind)
                for kind in kinds
            )
        )
        prediction = element_at(
            lit(kinds), array_position(scores, array_max(scores)).cast("int")
        )
        return materialize(
            scored.select(
                "issue_id", "labelled_kind", prediction.alias("predicted_kind")
            )
        )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums are order-independent and equal titles score equally."""
    return floor(log(value) * 1e6)
