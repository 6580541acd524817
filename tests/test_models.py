"""Tests for the models on held-out data and with little or no training data."""

import json
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from forgelake.models import (
    bots,
    forecast,
    issue_kinds,
    merge_prediction,
    recommendations,
    segments,
    star_farming,
)
from forgelake.plans import predictions
from forgelake.plans.defaults import FORECAST_START, LAST_WEEK_START, TRAINING_CUTOFF
from forgelake.schemas import (
    EVENT_FACT,
    ISSUES_DETAIL,
    PULL_REQUEST_DETAIL,
    PUSH,
    WATCH,
    WATCH_DETAIL,
)
from forgelake.sources.snapshot import Snapshot
from tests.comparison import connect_to_snapshot
from tests.samples import at, make_facts_df, rows, table


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def ask(folder):
    """Return a function that queries ground truth from the input tables, so no model is scored on its own labels."""
    database = connect_to_snapshot(folder)
    return lambda query: database.sql(query).fetchall()


def compute_auc(labelled_scores) -> float:
    positives = np.array([score for label, score in labelled_scores if label])[:, None]
    negatives = np.array([score for label, score in labelled_scores if label is False])
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


def test_merge_predictions_meet_auc_threshold_without_target_leakage(
    spark, folder, ask
):
    predicted = rows(predictions.predict_pull_request_merge(spark, folder))
    outcome_expr = (
        "first(merged ORDER BY created_at, event_id) FILTER (action = 'closed')"
    )
    outcomes = ask(
        f"SELECT pull_request_id, {outcome_expr} FROM pull_request_detail GROUP BY ALL"
    )
    assert {row[:2] for row in predicted} <= set(outcomes)
    assert compute_auc([row[1:] for row in predicted]) >= 0.75

    events_df = Snapshot(spark, folder).read(PULL_REQUEST_DETAIL)
    masked_df = events_df.filter(
        (col("created_at") < TRAINING_CUTOFF) | (col("action") == "opened")
    )
    masked_predictions = rows(
        merge_prediction.predict_merges(masked_df, TRAINING_CUTOFF)
    )
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predicted], abs=1e-6
    )


def test_bot_detection_uses_behaviour_not_login_or_id(spark, folder, ask):
    declared_bot_ids = {
        actor
        for (actor,) in ask(
            "SELECT actor_id FROM event_fact WHERE ends_with(actor_login, '[bot]')"
        )
    }
    scored = rows(
        predictions.detect_bot_accounts(spark, folder),
        "actor_id",
        "declared_bot",
        "bot_probability",
    )
    assert all(is_bot == (actor in declared_bot_ids) for actor, is_bot, _ in scored)
    assert compute_auc([row[1:] for row in scored]) >= 0.85

    masked_columns = {
        name: expr(f"-7 * {name}") for name in ("id", "actor_id", "repo_id", "org_id")
    }
    masked_columns["actor_login"] = expr(
        "if(endswith(actor_login, '[bot]'), '[bot]', 'robot')"
    )
    masked_scores_df = bots.detect_bots(
        Snapshot(spark, folder).read(EVENT_FACT).withColumns(masked_columns),
        LAST_WEEK_START,
    )
    assert [row[3] for row in rows(masked_scores_df)][::-1] == pytest.approx(
        [row[2] for row in scored], abs=1e-6
    )


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, folder, ask):
    predicted = rows(predictions.forecast_hourly_events(spark, folder))
    counts = Counter(
        ask("SELECT type, floor(epoch(created_at) / 3600) FROM event_fact")
    )
    for event_type, hour, *reported_counts, _ in predicted:
        assert reported_counts == [
            counts[event_type, hour.timestamp() / 3600 - lag_hours]
            for lag_hours in (0, 168)
        ]
    actual, naive, forecasts = np.array([row[2:] for row in predicted]).T
    assert len(predicted) == 360 and forecasts.min() >= 0
    assert abs(forecasts - actual).sum() < 0.8 * abs(naive - actual).sum()

    history_df = (
        Snapshot(spark, folder)
        .read(EVENT_FACT)
        .filter(col("created_at") < FORECAST_START)
    )
    assert [
        row[4]
        for row in rows(forecast.forecast_hourly_events(history_df, FORECAST_START))
    ] == pytest.approx(forecasts)


def test_segments_are_compact_and_assign_developers_to_nearest_centroid(spark, folder):
    result = np.array(
        [row[1:] for row in rows(predictions.segment_developers(spark, folder))]
    )
    shares = result[:, :-1]
    assignments = result[:, -1].astype(int)
    centroids = np.array(
        [shares[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(shares.sum(axis=1), 1)
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    assert ((shares - centroids[assignments]) ** 2).sum() <= 0.4 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_forecast_uses_history_regardless_of_age(spark):
    events_df = make_facts_df(
        spark,
        [
            {"type": PUSH, "created_at": at(hour)}
            for hour in range(24 * 7)
            for _ in range(5)
        ],
    )
    forecast_df = forecast.forecast_hourly_events(events_df, at(weeks=41)).filter(
        col("type") == PUSH
    )
    assert [count for (count,) in rows(forecast_df, "forecast_count")] == pytest.approx(
        [5] * 72, rel=0.1
    )


def test_issue_classifier_uses_tokens_seen_in_only_one_title(spark):
    training_examples = [("crash", "bug"), ("crash", "bug"), ("why how", "question")]
    issues = [
        {"issue_title": title, "labels": json.dumps([{"name": kind}])}
        for title, kind in training_examples
    ]
    issues += [
        {"issue_title": title, "created_at": at(1)}
        for title in ("How and why?", "unheard of")
    ]
    issues_df = table(
        spark,
        ISSUES_DETAIL,
        [issue | {"issue_id": n} for n, issue in enumerate(issues)],
    )
    assert rows(issue_kinds.classify_titles(issues_df, at(1))) == [
        (3, None, "question"),
        (4, None, "bug"),
    ]


def test_recommendations_use_repos_shared_by_only_two_developers(spark):
    interactions = [
        (1, 1),
        (2, 1),
        (2, 2),
        *((actor, 3 + actor % 4) for actor in range(10, 30)),
    ]
    events_df = make_facts_df(
        spark, [{"actor_id": actor, "repo_id": repo} for actor, repo in interactions]
    )
    assert rows(
        recommendations.recommend_repos(events_df, size=1).filter("actor_id = 1"),
        "repo_id",
    ) == [(2,)]


def infer_kind_from_labels(labels):
    parsed_labels = json.loads(labels) if labels and labels.startswith("[") else []
    kinds = {
        str(label.get("name")).lower()
        for label in parsed_labels
        if isinstance(label, dict)
    } & set(issue_kinds.KINDS)
    return kinds.pop() if len(kinds) == 1 else None


def test_issue_classifier_beats_majority_class_baseline(spark, folder, ask):
    latest_first_query = "SELECT issue_id, issue_title, labels FROM issues_detail ORDER BY created_at DESC, event_id DESC"
    earliest_by_issue = {issue: record for issue, *record in ask(latest_first_query)}
    labelled, prediction_by_title = [], {}
    for issue, kind, predicted in rows(
        predictions.classify_issue_titles(spark, folder)
    ):
        title, labels = earliest_by_issue[issue]
        assert (
            kind == infer_kind_from_labels(labels)
            and prediction_by_title.setdefault(title, predicted) == predicted
        )
        if kind:
            labelled.append((kind, predicted))
    majority_count = max(Counter(kind for kind, _ in labelled).values())
    assert sum(
        kind == predicted for kind, predicted in labelled
    ) >= majority_count + 0.25 * len(labelled)


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(spark, folder):
    history, holdout_pairs = defaultdict(set), set()
    events_df = (
        Snapshot(spark, folder)
        .read(EVENT_FACT)
        .select("actor_id", "repo_id", "created_at")
        .dropna()
    )
    for actor, repo, created_at in rows(events_df):
        if created_at < TRAINING_CUTOFF:
            history[actor].add(repo)
        else:
            holdout_pairs.add((actor, repo))
    actor_counts = Counter(repo for repos in history.values() for repo in repos)
    popular = sorted(actor_counts, key=lambda repo: (-actor_counts[repo], repo))
    baseline = {
        (a, r)
        for a, seen in history.items()
        for r in islice((r for r in popular if r not in seen), 10)
    }

    recommendations_by_actor = defaultdict(list)
    for actor, *entry in rows(predictions.recommend_repos(spark, folder)):
        recommendations_by_actor[actor].append(entry)
    assert recommendations_by_actor.keys() == history.keys()
    for actor, entries in recommendations_by_actor.items():
        ranks, repos, scores = zip(*entries, strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(repos) - history[actor]) == 10
    recommended = {
        (actor, repo)
        for actor, entries in recommendations_by_actor.items()
        for _, repo, _ in entries
    }
    assert len(recommended & holdout_pairs) >= 1.3 * len(baseline & holdout_pairs)


def test_recommends_all_unseen_repos_when_fewer_than_limit_remain(spark):
    events = [{"actor_id": 1, "repo_id": repo} for repo in range(35)]
    events += [{"actor_id": 2, "repo_id": 99}, {"actor_id": 3}]
    result = rows(
        recommendations.recommend_repos(make_facts_df(spark, events)),
        "actor_id",
        "repo_id",
    )
    assert result == [(1, 99), *((2, repo) for repo in range(10))]


def make_star_event(actor_id, repo_id, created_at):
    return {
        "actor_id": actor_id,
        "repo_id": repo_id,
        "type": WATCH,
        "action": "started",
        "created_at": created_at,
    }


def test_detects_synthetic_star_farms_among_real_stars(spark, folder):
    rng = random.Random(1)
    snapshot = Snapshot(spark, folder)
    real_events_df = snapshot.read(EVENT_FACT)
    repos = [
        repo for (repo,) in rows(real_events_df.select("repo_id").dropna().distinct())
    ]

    # Two synthetic farms, one spanning midnight. Each member skips one target and stars other repos to evade detection.
    farms = {range(-40, -10): 23, range(-8, 0): 57}
    synthetic_stars = []
    for members, hour in farms.items():
        targets = rng.sample(repos, 6)
        for actor in members:
            synthetic_stars += [
                make_star_event(actor, repo, at(hour + 2 * rng.random(), days=430))
                for repo in rng.sample(targets, 5)
            ]
            synthetic_stars += [
                make_star_event(actor, repo, at(300 * rng.random(), days=427))
                for repo in rng.sample(repos, 3)
            ]

    result_df = star_farming.star_rings(
        real_events_df.unionByName(make_facts_df(spark, synthetic_stars)),
        snapshot.read(WATCH_DETAIL),
    )
    expected = [(members[0], actor) for members in farms for actor in members]
    assert rows(result_df.filter("is_farm"), "group_id", "actor_id") == expected


def test_detects_star_farm_when_no_target_is_starred_by_half_its_members(spark, folder):
    rng = random.Random(2)
    snapshot = Snapshot(spark, folder)
    # A synthetic farm in which each of 60 accounts stars only 4 of 15 targets.
    members, targets = range(-60, 0), range(-15, 0)
    synthetic_stars = [
        make_star_event(actor, repo, at(rng.random(), days=430))
        for actor in members
        for repo in rng.sample(targets, 4)
    ]
    events_df = snapshot.read(EVENT_FACT).unionByName(
        make_facts_df(spark, synthetic_stars)
    )
    result_df = star_farming.star_rings(events_df, snapshot.read(WATCH_DETAIL))
    assert rows(result_df.filter("is_farm"), "actor_id") == [
        (actor,) for actor in members
    ]


def test_models_fall_back_without_informative_training_data(spark):
    opened_df = table(
        spark, PULL_REQUEST_DETAIL, [{"pull_request_id": 1, "action": "opened"}]
    )
    assert rows(merge_prediction.predict_merges(opened_df, at(0))) == [(1, None, 0.5)]

    uniform_df = make_facts_df(
        spark, [{"actor_id": actor, "type": PUSH} for actor in (1, 2) for _ in range(5)]
    )
    assert rows(bots.detect_bots(uniform_df, at(0))) == [
        (1, 5, False, 0.5),
        (2, 5, False, 0.5),
    ]
    assert rows(segments.segment_developers(uniform_df), "segment") == [(0,), (0,)]
    assert set(
        rows(forecast.forecast_hourly_events(uniform_df, at(0)), "forecast_count")
    ) == {(0.0,)}
    assert all(
        0 <= count < 100
        for (count,) in rows(
            forecast.forecast_hourly_events(uniform_df, at(1)), "forecast_count"
        )
    )

    kinds = ["Question", "question", "bug"]
    untitled_issues = [
        {"issue_id": n, "labels": f'[{{"name":"{kind}"}}]'}
        for n, kind in enumerate(kinds)
    ]
    issues_df = table(
        spark,
        ISSUES_DETAIL,
        [*untitled_issues, {"issue_id": 9, "created_at": at(1), "labels": "{"}],
    )
    assert rows(issue_kinds.classify_titles(issues_df, at(1))) == [
        (9, None, "question")
    ]
