"""Compare graph and similarity jobs with brute-force results on graphs with hubs, long chains and edge-case rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from forgelake.operators import network, similarity, skew
from forgelake.schemas import (
    FORK,
    FORK_DETAIL,
    ISSUES,
    PULL_REQUEST,
    PUSH,
    WATCH,
    WATCH_DETAIL,
)
from tests.samples import at, make_facts_df, rows, table

pytestmark = pytest.mark.usefixtures("as_if_huge")

BOT_ID = 99


def generate_events(
    seed: int, num_events: int, num_actors: int, num_repos: int
) -> list[dict]:
    """Generate events with overlapping actor and repo IDs, low-ID hubs, and a bot whose login appears only once."""
    rng = random.Random(seed)

    def sample_id(limit):
        return None if rng.random() < 0.03 else int(limit * rng.random() ** 2)

    types = [PUSH, PUSH, PULL_REQUEST, ISSUES, WATCH, FORK, None]
    events = [
        {
            "actor_id": sample_id(num_actors),
            "repo_id": sample_id(num_repos),
            "type": rng.choice(types),
        }
        for _ in range(num_events)
    ]
    events += [
        {"actor_id": BOT_ID, "repo_id": repo, "type": PUSH} for repo in range(num_repos)
    ]
    return [
        *events,
        {"actor_id": BOT_ID, "actor_login": "helper[bot]"},
        {"actor_login": "nobody[bot]"},
    ]


def count_edges(events, predicate=lambda event: True) -> Counter:
    pairs = (
        (event.get("actor_id"), event.get("repo_id"))
        for event in events
        if "repo_id" in event and predicate(event)
    )
    return Counter(pair for pair in pairs if None not in pair)


def group_actors_by_repo(edges) -> dict[int, set[int]]:
    actors_by_repo = defaultdict(set)
    for actor, repo in edges:
        actors_by_repo[repo].add(actor)
    return actors_by_repo


def test_connected_components_handle_long_paths(spark):
    chain = random.Random(2).sample(range(1000, 1060), 60)
    events = generate_events(1, 150, 90, 120)
    events += [
        {"actor_id": 500 + n, "repo_id": repo, "type": PUSH}
        for n in range(59)
        for repo in chain[n : n + 2]
    ]
    components = []
    edges = count_edges(
        events,
        lambda event: event["type"] in (PUSH, PULL_REQUEST)
        and event["actor_id"] != BOT_ID,
    )
    for repo, actors in group_actors_by_repo(edges).items():
        overlapping = [component for component in components if component[1] & actors]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(
            (
                {repo}.union(*(r for r, _ in overlapping)),
                actors.union(*(a for _, a in overlapping)),
            )
        )
    expected = sorted(
        (repo, min(repos), len(repos), len(actors))
        for repos, actors in components
        for repo in repos
    )
    assert len(components) > 3
    assert (
        rows(network.collaboration_components(make_facts_df(spark, events))) == expected
    )


@pytest.mark.parametrize("iterations", [3, 20])
def test_repo_influence_matches_full_graph_pagerank(spark, iterations):
    events = generate_events(3, 200, 40, 30)
    neighbours = defaultdict(list)
    for actor, repo in count_edges(events):
        neighbours["actor", actor].append(("repo", repo))
        neighbours["repo", repo].append(("actor", actor))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85 * sum(scores[other] / len(neighbours[other]) for other in adjacent)
            for node, adjacent in neighbours.items()
        }
    repos = sorted(node for node in scores if node[0] == "repo")
    expected = [
        (node[1], len(neighbours[node]), pytest.approx(scores[node], rel=1e-12))
        for node in repos
    ]
    assert (
        rows(network.repo_influence(make_facts_df(spark, events), iterations))
        == expected
    )


def test_communities_match_weighted_label_propagation(spark):
    events = generate_events(4, 400, 90, 70)
    edges = count_edges(
        events,
        lambda event: event["type"] not in (None, WATCH, FORK)
        and event["actor_id"] != BOT_ID,
    )

    def propagate_labels(labels, dst_index):
        label_weights = defaultdict(Counter)
        for edge, weight in edges.items():
            label_weights[edge[dst_index]][labels[edge[1 - dst_index]]] += weight
        return {
            node: min((-total, label) for label, total in totals.items())[1]
            for node, totals in label_weights.items()
        }

    labels = {repo: repo for _, repo in edges}
    for _ in range(10):
        labels = propagate_labels(propagate_labels(labels, 0), 1)
    sizes = Counter(labels.values())
    assert rows(network.repo_communities(make_facts_df(spark, events))) == sorted(
        (r, c, sizes[c]) for r, c in labels.items()
    )


def test_fork_lineage_resolves_deep_chains_and_returns_nulls_for_cycles(spark):
    chain = [{"repo_id": n, "forkee_id": n + 1} for n in range(37)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (102, 103)]
    cycle = [{"repo_id": parent, "forkee_id": fork} for parent, fork in cycle_with_tail]
    invalid_forks = [{"repo_id": 7, "forkee_id": 7}, {"repo_id": 7}, {"forkee_id": 200}]
    duplicate_forks = [{"repo_id": 300, "forkee_id": 5, "created_at": at(1)}]
    forks_df = table(
        spark, FORK_DETAIL, duplicate_forks + invalid_forks + chain + cycle
    )
    expected = [(n + 1, n, 0, n + 1, 37) for n in range(37)]
    expected += sorted(
        (fork["forkee_id"], fork["repo_id"], None, None, None) for fork in cycle
    )
    assert rows(network.fork_lineage(forks_df)) == expected


@pytest.mark.parametrize("prolific_above", [1000, 12, 1])
def test_co_starred_repos_are_exact_for_any_high_degree_threshold(
    spark, prolific_above
):
    events = generate_events(5, 900, 95, 80) + [
        {"actor_id": a, "repo_id": r} for a in (200, 201) for r in range(60, 99)
    ]
    stars = [event | {"action": "started"} for event in events] + [
        {"actor_id": 1, "repo_id": 98, "action": "stopped"}
    ]
    actors_by_repo = group_actors_by_repo(count_edges(events))
    candidates_by_repo = defaultdict(list)
    for repo, other in permutations(actors_by_repo, 2):
        if (shared_count := len(actors_by_repo[repo] & actors_by_repo[other])) >= 2:
            candidates_by_repo[repo].append(
                (
                    -shared_count,
                    other,
                    shared_count / len(actors_by_repo[repo] | actors_by_repo[other]),
                )
            )
    expected = sorted(
        (repo, rank, other, -negated_count, jaccard)
        for repo, candidates in candidates_by_repo.items()
        for rank, (negated_count, other, jaccard) in enumerate(
            sorted(candidates)[:10], 1
        )
    )
    assert (
        rows(
            similarity.co_starred_repos(
                table(spark, WATCH_DETAIL, stars), 10, prolific_above
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_repos_returns_exactly_the_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    events = generate_events(6, 900, 30, 80)
    actors_by_repo = group_actors_by_repo(
        count_edges(events, lambda event: event["actor_id"] != BOT_ID)
    )
    eligible_repos = sorted(
        repo for repo in actors_by_repo if len(actors_by_repo[repo]) >= 5
    )
    scored_pairs = [
        (
            a,
            b,
            len(actors_by_repo[a] & actors_by_repo[b])
            / len(actors_by_repo[a] | actors_by_repo[b]),
        )
        for a, b in combinations(eligible_repos, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert 0 < len(expected) < len(scored_pairs)
    assert (
        rows(similarity.similar_repos(make_facts_df(spark, events), threshold))
        == expected
    )


def test_accounts_starring_every_repo_do_not_cause_quadratic_work(spark):
    num_repos = 60_000
    stars_df = spark.range(3 * num_repos).selectExpr(
        "id div 3 as repo_id", "id % 3 as actor_id", "'started' as action"
    )
    result_df = similarity.co_starred_repos(stars_df)
    assert rows(
        result_df.selectExpr("count(*)", "min(shared_count)", "max(other_repo_id)")
    ) == [(10 * num_repos, 3, 10)]


@pytest.fixture
def pairs_made(monkeypatch):
    """Record the output row count of each tiled join, where many-to-many matches can fan out."""
    row_counts = []

    def tiled_join_spy(*args):
        joined_df = skew.tiled_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", tiled_join_spy)
    return row_counts


@pytest.mark.parametrize("accounts", [64, 200])
def test_join_size_stays_bounded_when_many_accounts_star_every_repo(
    spark, pairs_made, accounts
):
    num_repos = 2000
    dense_stars_df = spark.range(accounts * num_repos).selectExpr(
        f"id % {num_repos} as repo_id", f"id div {num_repos} as actor_id"
    )
    paired_stars_df = spark.range(num_repos).selectExpr("id", "1000 + id div 2")
    result_df = similarity.co_starred_repos(
        dense_stars_df.union(paired_stars_df).selectExpr("*", "'started' as action")
    )
    assert rows(result_df.groupBy("shared_count").count()) == [
        (accounts, 9 * num_repos),
        (accounts + 1, num_repos),
    ]
    assert sum(pairs_made) < 3 * accounts


def test_a_few_developers_active_in_every_repo_generate_no_candidate_pairs(
    spark, pairs_made
):
    columns = (
        "id div 10 as repo_id",
        "if(id % 10 < 4, id % 10, id + 10) as actor_id",
        "'dev' as actor_login",
    )
    assert similarity.similar_repos(spark.range(40_000).selectExpr(*columns)).isEmpty()
    assert pairs_made == [0, 0]
