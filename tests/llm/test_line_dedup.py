"""Test the suffix array against sorting and line deduplication against brute force, using synthetic texts."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, sequence, size

from forgelake.llm import frames, queries
from forgelake.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from forgelake.llm.suffix_array import lcp_intervals, sort_suffixes
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch
from tests.llm.samples import make_documents_df, uses_python_workers
from tests.samples import rows

LONG_LINE = "A line that is long enough to count by itself."


def is_prose_line(line):
    words = [word for word in line.split() if any(map(str.isalpha, word))]
    return (
        len(words) > 1
        and not line[0].isspace()
        and not set(line) & set("{}[]<>=;|`#*_\\")
    )


def deduplicate_lines_brute_force(records, min_chars, min_documents=20):
    """Remove boilerplate and the longest repeated run at each line; return {doc_id: (remaining text, removed runs)}."""
    doc_frequency = Counter(
        line for _, text in records for line in set(text.split("\n"))
    )
    seen_suffixes, result = defaultdict(list), {}
    for doc_id, text in sorted(records):
        lines, removed = text.split("\n"), {}
        for start, line in enumerate(lines):
            suffix = lines[start:]
            if (
                seen_suffixes[line]
                and is_prose_line(line)
                and doc_frequency[line] >= min_documents
            ):
                removed.setdefault(start, "boilerplate")
            for seen_suffix in seen_suffixes[line]:
                lcp_length = next(
                    n
                    for n in range(len(suffix), 0, -1)
                    if suffix[:n] == seen_suffix[:n]
                )
                if (
                    sum(len(shared_line) + 1 for shared_line in suffix[:lcp_length])
                    >= min_chars
                ):
                    removed |= dict.fromkeys(range(start, start + lcp_length), "run")
            seen_suffixes[line].append(suffix)
        runs = [
            (rule, list(run))
            for rule, run in groupby(range(len(lines)), removed.get)
            if rule
        ]
        remaining = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        result[doc_id] = remaining, [
            {"start": run[0], "length": len(run), "rule": rule} for rule, run in runs
        ]
    return result


def test_prefix_doubling_sorts_suffixes_and_lcp_intervals_group_equal_prefixes(
    spark, as_if_huge
):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 16)) for _ in range(20)] + [
        [0] * 16
    ] * 2
    records = [
        (n, pos, ids[pos], ids[pos:])
        for n, ids in enumerate(sequences)
        for pos in range(len(ids))
    ]
    suffixes_df = create_literal_df(
        spark, records, "sequence int, position int, rank long, ahead array<long>"
    )
    with Scratch(spark) as scratch:
        ranked_df = sort_suffixes(suffixes_df, ["sequence"], "position", 1000, scratch)
        entries_df = scratch.table(
            ranked_df.select("rank", "ahead", col("ahead").alias("suffix")).distinct()
        )
        sorted_suffixes = [
            tuple(suffix) for _, suffix in rows(entries_df, "rank", "suffix")
        ]
        intervals_df = lcp_intervals(
            entries_df, sequence(lit(1), size("ahead")), scratch
        )
        members = rows(intervals_df, "suffix", "length", "interval")
    assert sorted_suffixes == sorted({tuple(record[3]) for record in records})
    interval_prefixes = {
        ((length, interval), tuple(suffix[:length]))
        for suffix, length, interval in members
    }
    assert (
        len(interval_prefixes)
        == len({key for key, _ in interval_prefixes})
        == len({prefix for _, prefix in interval_prefixes})
    )


def test_line_dedup_query_matches_brute_force(spark, corpus, database):
    expected = deduplicate_lines_brute_force(
        database.sql("SELECT doc_id, text FROM documents").fetchall(), 32
    )
    result_df = queries.deduplicated_lines(spark, corpus)
    assert rows(result_df, "doc_id", "text", "n_removed_lines") == [
        (doc_id, text, sum(run["length"] for run in runs))
        for doc_id, (text, runs) in expected.items()
    ]
    assert not uses_python_workers(result_df)


# No line appears in 100 documents, so min_documents=100 exercises only the repeated-run rule.
@pytest.mark.parametrize(
    ("min_chars", "min_documents"), [(1, 100), (14, 100), (14, 20)]
)
def test_runs_of_short_and_long_lines_are_maximal(
    spark, as_if_huge, monkeypatch, min_chars, min_documents
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(min_chars)
    lines = ["", "a", "a", "a", "b é", "b é", "a\r", "seven..", "a line of its own"]
    records = [
        (
            doc_id,
            "\n".join(rng.choices([*lines, f"only {doc_id}"], k=rng.randint(1, 25))),
        )
        for doc_id in range(-5, 70)
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, records[::-1]), min_chars, min_documents=min_documents
    )
    actual = {
        row["doc_id"]: (row["text"], row["removed_runs"])
        for row in result_df.toArrow().to_pylist()
    }
    assert actual == deduplicate_lines_brute_force(records, min_chars, min_documents)


def test_removes_short_boilerplate_line_shared_by_twenty_documents(spark):
    with_footer = [
        (doc_id, f"top {doc_id}\n \nend {doc_id}\nAll rights reserved.")
        for doc_id in range(20)
    ]
    below_threshold = [
        (doc_id, f"Yes.\nonly {doc_id}\nYes.") for doc_id in [*range(20, 39), 38]
    ]
    without_footer = [
        (doc_id, text.removesuffix("\nAll rights reserved."))
        for doc_id, text in with_footer[1:]
    ]
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, below_threshold + with_footer[::-1])
    )
    assert rows(deduplicated_df) == rows(
        make_documents_df(spark, [with_footer[0], *without_footer, *below_threshold])
    )


def test_preserves_short_structural_lines_in_code_and_tables(spark):
    def make_snippet(doc_id):
        code = [
            f"int f{doc_id}() {{",
            "  }",
            "}",
            f"f{doc_id};",
            "} else if (x) {",
            f"g{doc_id};",
            "  return it",
        ]
        return "\n".join(["```c", *code, "```", f"| a{doc_id} |", "|---|"])

    df = make_documents_df(
        spark, [(doc_id, make_snippet(doc_id)) for doc_id in range(25)]
    )
    assert rows(deduplicate_lines(df)) == rows(df)


def test_deduplicate_lines_handles_edge_cases(spark):
    unchanged = [
        (1, f"{LONG_LINE}\nshort"),
        (1, f"{LONG_LINE}\nshort"),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "short"),
    ]
    changed = [
        (6, f"{LONG_LINE}\n "),
        (None, f"mine\n{LONG_LINE}"),
        (7, "\n".join([LONG_LINE[::-1]] * 50_000)),
    ]
    same_id_records = [(8, f"{LONG_LINE.upper()}\n{tail}") for tail in "xy"]
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, unchanged + changed + same_id_records)
    )
    expected_df = make_documents_df(
        spark, [*unchanged, (None, "mine"), (7, LONG_LINE[::-1])]
    )
    assert rows(deduplicated_df.filter("doc_id is distinct from 8")) == rows(
        expected_df
    )
    assert sorted(
        len(text) for (text,) in rows(deduplicated_df.filter("doc_id = 8"), "text")
    ) == [1, len(same_id_records[0][1])]


def test_split_by_ids_separates_matched_and_unmatched_rows(spark):
    df = make_documents_df(
        spark, [(doc_id, "text") for doc_id in range(-100, 900)]
    ).selectExpr("*", "1 as word", "2 as bits")
    matched_df, unmatched_df = frames.split_by_ids(
        df, col("doc_id"), spark.range(-100, 900, 50)
    )
    assert rows(matched_df) == rows(df.filter("doc_id % 50 = 0"))
    assert rows(unmatched_df) == rows(df.filter("doc_id % 50 != 0"))


@pytest.mark.parametrize("bitmap_words", [0, 1])
def test_undersized_bitmap_does_not_affect_results(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(frames, "BITMAP_WORDS", bitmap_words)
    records = [
        (doc_id, f"own {doc_id}" if doc_id % 5 else f"own {doc_id}\n{LONG_LINE}")
        for doc_id in range(200)
    ]
    result = (
        remove_repeated_lines(make_documents_df(spark, records))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [(row["text"], row["removed_runs"]) for row in result] == list(
        deduplicate_lines_brute_force(records, 32).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(make_documents_df(spark, []))) == []
