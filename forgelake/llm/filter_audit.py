"""What each of several filters removes, in every order in which they could run, from one pass over the rows.

The rows are counted in *cells*, by the mask of the filters that they fail. What survives depends only on the set of
filters that have run. A Gray code visits all these sets by switching one filter on or off at a time, while each cell
counts the active filters that it fails: it leaves the survivors when that counter rises from zero, and returns when
it falls back. The survivors of every set are stored, and each figure of the audit is a difference between two of them.
Only built-in functions are used.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    count_if,
    element_at,
    getbit,
    inline,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from forgelake.llm.frames import array_literal, let

MAX_FILTERS = 10
"""A part has up to 2 ** filters cells, and the walk visits each of them as many times."""

MAX_ORDERS = 50_000


def audit_filters(
    rows: DataFrame,
    failures: Mapping[str, Column | str],
    part: Column | str,
    losses: Mapping[str, Column | str] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` from 1, for filters given as conditions of ``failures``.

    ``orders`` lists the sequences of filter names to report, by default all permutations; each is named by joining
    them with the ``separator``. The columns count rows of the part, and zeros are included:

    - ``kept``: those left after this step; ``removed``: those that it takes out.
    - ``redundant``: those that fail its filter but went earlier; ``unique_fails``: those that fail no other filter.
    - One column per entry of ``losses``: the removed ones that meet its condition.
    - ``shapley``: what the filter removes, summed over all permutations. Divided by their number, this is its fair
      share of all removals.

    A null condition counts as false, and a null part is a part like any other. Repeated rows count as often as they
    occur, an empty table gives no rows, and other columns are ignored. Cells are counted within each task first, so
    it does not matter how many rows one part holds.
    """
    names, losses = list(failures), losses or {}
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    if orders is None and factorial(len(names)) > MAX_ORDERS:
        raise ValueError(
            f"{len(names)} filters have too many orders to report them all; name the orders"
        )
    mask = sum(
        when(_to_column(failures[name]), 1 << bit).otherwise(0)
        for bit, name in enumerate(names)
    )
    counts = array(F.count("*"), *map(count_if, losses.values()))
    cells = rows.groupBy(_to_column(part).alias("part"), mask.alias("mask")).agg(
        counts.alias("counts")
    )
    parts = cells.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("cells")
    )
    walked = parts.select(
        "part",
        count_survivors_by_subset(col("cells"), len(names), 1 + len(losses)).alias(
            "states"
        ),
    )
    shared = walked.withColumn(
        "shares",
        array(*(_shapley_numerator(bit, len(names)) for bit in range(len(names)))),
    )
    steps = shared.select(
        "*",
        inline(
            _build_steps(
                names, permutations(names) if orders is None else orders, separator
            )
        ),
    )

    states = col("states")
    removed = _removed_count(col("before"), col("after"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        states[col("after")][0].alias("kept"),
        removed.alias("removed"),
        (_removed_count(0, col("alone")) - removed).alias("redundant"),
        _removed_count(col("others"), _gray_decode((1 << len(names)) - 1)).alias(
            "unique_fails"
        ),
        *(
            _removed_count(col("before"), col("after"), count).alias(name)
            for count, name in enumerate(losses, start=1)
        ),
        col("shares")[col("bit")].alias("shapley"),
    )


def count_survivors_by_subset(cells: Column, filters: int, width: int) -> Column:
    """For each set of active filters, in Gray code order, the sum of the ``counts`` of the cells that fail none.

    ``cells`` is an array of ``mask`` and ``counts``, and the counts are arrays of ``width`` numbers.
    """

    def plus(start: Column, changes: Column) -> Column:
        """``start`` plus each cell's counts times its entry in ``changes``."""
        weighted = zip_with(
            cells, changes, lambda cell, change: cell.withField("change", change)
        )
        return aggregate(
            F.filter(weighted, lambda cell: cell["change"] != 0),
            start,
            lambda total, cell: zip_with(
                total, cell["counts"], lambda old, count: old + cell["change"] * count
            ),
        )

    def toggle(walk: Column, move: Column) -> Column:
        def given_counters(counters: Column) -> Column:
            changes = zip_with(
                walk["counters"],
                counters,
                lambda old, new: _is_zero(new) - _is_zero(old),
            )
            states = array_append(
                walk["states"], plus(element_at(walk["states"], -1), changes)
            )
            return struct(counters.alias("counters"), states.alias("states"))

        def recount(cell: Column, counter: Column) -> Column:
            return counter + getbit(cell["mask"], move["bit"]) * move["direction"]

        return let(zip_with(cells, walk["counters"], recount), given_counters)

    bits = [(visit & -visit).bit_length() - 1 for visit in range(1, 1 << filters)]
    moves = [
        {"bit": bit, "direction": 1 if _gray_encode(visit) >> bit & 1 else -1}
        for visit, bit in enumerate(bits, 1)
    ]
    everyone = plus(
        array_repeat(lit(0).cast("long"), width), array_repeat(lit(1), size(cells))
    )
    start = struct(
        array_repeat(lit(0), size(cells)).alias("counters"),
        array(everyone).alias("states"),
    )
    return aggregate(
        array_literal(moves, "array<struct<bit: int, direction: int>>"), start, toggle
    )["states"]


def _build_steps(
    names: list[str], orders: Iterable[Sequence[str]], separator: str
) -> Column:
    """Per step: its filter's ``bit``, and the states ``before``, ``after``, of it ``alone`` and of the ``others``."""
    steps, everything = [], (1 << len(names)) - 1
    for order in orders:
        if len(set(order)) < len(order) or not set(order) <= set(names):
            raise ValueError(f"an order may name each of {names} once, unlike {order}")
        done = 0
        for step, bit in enumerate(map(names.index, order), start=1):
            subsets = {
                "before": done,
                "after": done | 1 << bit,
                "alone": 1 << bit,
                "others": everything ^ 1 << bit,
            }
            visits = {role: _gray_decode(subset) for role, subset in subsets.items()}
            steps.append(
                {"filter_order": separator.join(order), "step": step, "bit": bit}
                | visits
            )
            done |= 1 << bit
    fields = "filter_order: string, step: int, bit: int, before: int, after: int, alone: int, others: int"
    return array_literal(steps, f"array<struct<{fields}>>")


def _shapley_numerator(bit: int, filters: int) -> Column:
    """What a filter removes after each set of others, times the number of orders in which just those precede it."""
    terms = [
        {
            "before": _gray_decode(done),
            "after": _gray_decode(done | 1 << bit),
            "orders": factorial(done.bit_count())
            * factorial(filters - 1 - done.bit_count()),
        }
        for done in range(1 << filters)
        if not done >> bit & 1
    ]
    return aggregate(
        array_literal(terms, "array<struct<before: int, after: int, orders: long>>"),
        lit(0).cast("long"),
        lambda total, term: total
        + term["orders"] * _removed_count(term["before"], term["after"]),
    )


def _removed_count(before: Column | int, after: Column | int, count: int = 0) -> Column:
    return col("states")[before][count] - col("states")[after][count]


def _gray_encode(visit: int) -> int:
    """The mask of the filters that are active at this point of the walk."""
    return visit ^ visit >> 1


def _gray_decode(subset: int) -> int:
    """The point of the walk at which exactly these filters are active."""
    return subset and subset ^ _gray_decode(subset >> 1)


def _is_zero(counter: Column) -> Column:
    return (counter == 0).cast("int")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
