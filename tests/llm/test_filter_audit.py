"""Test the filter audit against applying the filters sequentially, using synthetic data."""

import random
from collections import Counter
from itertools import compress, permutations

import pytest

from forgelake.llm import queries
from forgelake.llm.filter_audit import audit_filters
from forgelake.llm.text_filters import FLAG_COLUMNS, TextFilters
from forgelake.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    connect_to_corpus,
    make_documents_df,
    uses_python_workers,
    with_clashing_columns,
)
from tests.samples import rows


def evaluate_filter_permutations(records, names):
    """Compute audit rows for every filter order from (group, failed filter set, high-value flag) records."""
    result = []
    for group in {record[0] for record in records}:
        group_rows = [record[1:] for record in records if record[0] == group]
        steps, removal_totals = [], Counter()
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [
                    is_high_value
                    for failed, is_high_value in remaining
                    if name in failed
                ]
                remaining = [row for row in remaining if name not in row[0]]
                redundant = sum(name in failed for failed, _ in group_rows) - len(
                    removed
                )
                unique = sum(failed == {name} for failed, _ in group_rows)
                steps.append(
                    (
                        name,
                        ">".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        sum(removed),
                    )
                )
                removal_totals[name] += len(removed)
        result += [(group, *metrics, removal_totals[name]) for name, *metrics in steps]
    return result


@pytest.mark.parametrize(
    "names",
    [
        ["mask"],
        ["step", "states"],
        ["counts", "cells", "bit", "kept", "before", "after"],
    ],
)
def test_audit_matches_sequential_filtering_in_every_order(spark, names):
    rng = random.Random(len(names))
    groups = rng.choices(["a", "a", "", None], k=90)
    values = [
        (group, *rng.choices([True, False, None], k=len(names) + 1)) for group in groups
    ]
    schema = ", ".join(
        ["source string", *(f"{name} boolean" for name in [*names, "precious"])]
    )
    df = with_clashing_columns(create_literal_df(spark, values, schema))
    audit_df = audit_filters(
        df,
        dict(zip(names, names, strict=True)),
        "source",
        {"lost": "precious"},
        separator=">",
    )
    records = [
        (group, set(compress(names, failure_flags)), bool(is_high_value))
        for group, *failure_flags, is_high_value in values
    ]
    assert Counter(rows(audit_df)) == Counter(
        evaluate_filter_permutations(records, names)
    )


def test_audit_handles_explicit_orders_empty_input_and_invalid_arguments(spark):
    df = create_literal_df(
        spark, [(True, True), (True, False), (False, False)], "x boolean, y boolean"
    )
    failures = {"X": "x", "Y": df["y"]}
    group_key = df["x"].isNull()
    assert (
        rows(audit_filters(df, failures, group_key, orders=["YX"]))
        == rows(audit_filters(df, failures, group_key))[2:]
    )
    assert rows(audit_filters(df.limit(0), failures, group_key)) == []
    for filters, orders in [
        ({}, None),
        (failures, ["XX"]),
        (dict.fromkeys("123456789"), None),
    ]:
        with pytest.raises(ValueError):
            audit_filters(df, filters, group_key, orders=orders)


def test_filters_flag_only_rows_beyond_their_thresholds(spark, as_if_huge):
    cases = [
        (1, None, {"too_short"}),
        (2, "", {"too_short", "is_copy"}),
        (3, "a b c d", {"too_short"}),
        (4, "a\tb\x0bb\ra", set()),
        (5, "a b b a a", {"repetitive"}),
        (6, "A a É " + "é" * 44, set()),
        (7, "A a É " + "😀" * 43, {"shouting"}),
        (8, " ".join(map(str, range(200_000))) + "|", {"has_symbol"}),
        *[(9, "w x y z", set())] * 2,
        *[(doc_id, "w x y z", {"is_copy"}) for doc_id in range(10, 30)],
        (None, "w x y z", set()),
    ]
    df = make_documents_df(spark, [case[:2] for case in cases]).selectExpr(
        "*", "1 as digest", "2 as first", "3 as is_copy"
    )
    flagged_df = TextFilters(min_words=4).judge(df, keep=["digest", "first", "is_copy"])
    expected = [
        (doc_id, 1, 2, *(flag in failed for flag in FLAG_COLUMNS))
        for doc_id, _, failed in cases
    ]
    assert rows(flagged_df) == expected
    assert rows(TextFilters().judge(make_documents_df(spark, []))) == []


def test_filter_interactions_query_matches_reference_sql(spark, any_corpus):
    audit_df = queries.filter_interactions(spark, any_corpus)
    assert_same_rows(
        audit_df.toArrow(),
        connect_to_corpus(any_corpus),
        queries.FILTER_INTERACTIONS_SQL,
    )
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert not uses_python_workers(audit_df)
