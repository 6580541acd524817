"""Delete the later copies of repeated runs of lines, found through a suffix array over line ids.

Every line that occurs twice gets an id. Unique lines cannot be part of a repeat, so they only cut a document into
sequences of ids. In the suffix array of these sequences, all copies of a run form one longest-common-prefix
interval, of which the earliest member stays.

A repeated run that is long enough is exactly covered by its *tight* runs: the shortest long-enough ones that start
or end at each of its lines. So only their intervals are needed, the suffixes are sorted just as deep as the longest
of them, and merging the later copies gives the maximal runs.

A line too short to be such a run may repeat by chance, or give code and tables their structure. But if it is a few
plain words and many documents hold it, it is boilerplate, and its later copies go as well. Only built-in functions
are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forgelake.llm.frames import (
    broadcast_or_salted_join,
    let,
    salted_join,
    split_by_ids,
    temp_column_name,
)
from forgelake.llm.suffix_array import assign_global_rank, lcp_intervals, sort_suffixes
from forgelake.sources.scratch import Scratch, materialize

RUN, BOILERPLATE = "run", "boilerplate"

# Not indented, without the signs of code and markup, and with two words or a letter of a script that has no case.
_PLAIN_TEXT_PATTERN = (
    r"(?U)^(?!\s)(?![^\n]*[{}\[\]<>=;|`#*_\\])(?:.*\p{L}\S*\s.*\p{L}|.*\p{Lo})"
)

_DOCUMENT_KEY = ["document", "version"]
_SEQUENCE_KEY = [*_DOCUMENT_KEY, "sequence"]
_LINE_CONTENT_KEY = ["hash", "checksum", "chars"]
_MAX_ID = (1 << 63) - 1


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 32,
    column: str = "removed_runs",
    min_documents: int = 20,
) -> DataFrame:
    """Delete from each ``text`` every run of lines that occurred before and has at least ``min_chars`` characters.

    A shorter line that occurred before goes too, if at least ``min_documents`` documents hold it and it is plain
    words: at least two, not indented, and without any of the signs of code and markup. So a footer goes, while
    closing braces, code fences and table rules stay.

    Lines end at line feeds, count with one, and are compared exactly. "Before" means in a document with a smaller
    ``doc_id``, or starting further up in the same one, so the first occurrence of every line stays. ``column`` lists
    the deleted maximal runs by their ``start`` line from 0, their ``length``, and the ``rule`` that deleted them:
    ``run``, or else ``boilerplate``.

    Every row stays, with an empty text if all its lines go. A null text stays null. Null ids come last. Different
    texts with one id are ordered by their hashes, and identical rows are one document and get the same result.
    An empty table stays empty.
    """
    if min_chars < 1 or min_documents < 1:
        raise ValueError("min_chars and min_documents must be positive")
    with Scratch(documents.sparkSession) as scratch:
        suffixes = scratch.table(
            _build_suffixes(
                _find_repeated_lines(documents, min_chars, scratch), min_chars
            )
        )
        boilerplate = _find_duplicate_boilerplate(
            suffixes.filter(col("is_short")), min_documents, scratch
        )
        depth = suffixes.agg(F.max(array_size("ahead"))).first()[0] or 0
        suffixes = sort_suffixes(
            suffixes.drop("is_short"), _SEQUENCE_KEY, "line", depth, scratch
        )
        copies = _find_duplicate_runs(suffixes, scratch).withColumn(
            "in_run", col("line")
        )
        listed = (
            sort_array(collect_set(name)).alias(f"{name}s")
            for name in ("line", "in_run")
        )
        deleted = materialize(
            copies.unionByName(boilerplate, allowMissingColumns=True)
            .groupBy(_DOCUMENT_KEY)
            .agg(*listed)
        )

    touched, untouched = split_by_ids(
        documents, _document_key()["document"], deleted.select("document")
    )
    unchanged = untouched.withColumn(column, array())
    work = temp_column_name(unchanged)
    deleted = deleted.select(struct("*").alias(work))
    same_document = [key == col(work)[name] for name, key in _document_key().items()]
    lines = col(work)["lines"]
    text = when(lines.isNull(), col("text")).otherwise(
        _delete_lines(col("text"), lines)
    )
    in_runs = col(work)["in_runs"]
    runs = concat(
        _runs(in_runs, RUN),
        let(array_except(lines, in_runs), lambda others: _runs(others, BOILERPLATE)),
    )
    runs = coalesce(sort_array(runs), array())
    shortened = (
        touched.join(deleted, same_document, "left")
        .withColumns({"text": text, column: runs})
        .drop(work)
    )
    return shortened.union(unchanged)


def deduplicate_lines(
    documents: DataFrame, min_chars: int = 32, min_documents: int = 20
) -> DataFrame:
    """The documents after ``remove_repeated_lines``, except those of which it leaves nothing but white space."""
    runs = temp_column_name(documents)
    shortened = remove_repeated_lines(documents, min_chars, runs, min_documents)
    return shortened.filter((size(runs) == 0) | col("text").rlike(r"\S")).drop(runs)


def _document_key() -> dict[str, Column]:
    return {
        "document": coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        "version": xxhash64("text"),
    }


def _find_repeated_lines(
    documents: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """The place, ``chars`` and id, as ``rank``, of each line that is not unique. No text is shuffled.

    A line ``is_short`` if it is plain words, but too short to be a run by itself.
    """
    chars = length("content") + 1
    texts = documents.select(
        *(key.alias(name) for name, key in _document_key().items()), "text"
    )
    lines = scratch.table(
        texts.select(
            *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "content")
        ).select(
            *_DOCUMENT_KEY,
            "line",
            xxhash64("content").alias("hash"),
            F.hash("content").alias("checksum"),
            chars.alias("chars"),
            ((chars < min_chars) & col("content").rlike(_PLAIN_TEXT_PATTERN)).alias(
                "is_short"
            ),
        )
    )
    repeated = lines.groupBy(_LINE_CONTENT_KEY).count().filter(col("count") > 1)
    ids = scratch.table(assign_global_rank(repeated, "rank"))
    return (
        broadcast_or_salted_join(lines, ids, _LINE_CONTENT_KEY)
        .drop("hash", "checksum", "count")
        .distinct()
    )


def _build_suffixes(lines: DataFrame, min_chars: int) -> DataFrame:
    """Per line, the length of the ``shortest`` tight run from there, and the ids ``ahead`` in the longest.

    Both are null where the rest of the sequence is too short.
    """
    position = row_number().over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("line"))
    sequence = Window.partitionBy(*_SEQUENCE_KEY)
    starting_soon, ending_soon = (
        sequence.orderBy(edge).rangeBetween(0, min_chars - 1)
        for edge in ("start", "end")
    )
    is_long_enough = F.max("end").over(starting_soon) - col("start") >= min_chars
    shortest = count("*").over(starting_soon).cast("int")
    longest = greatest(shortest, count("*").over(ending_soon).cast("int"))
    ahead = F.slice(
        collect_list("rank").over(sequence.orderBy("end").rowsBetween(0, min_chars)),
        1,
        longest,
    )
    return (
        lines.withColumn("sequence", col("line") - position)
        .withColumn("end", F.sum("chars").over(sequence.orderBy("line")))
        .withColumn("start", col("end") - col("chars"))
        .withColumns(
            {
                "shortest": when(is_long_enough, shortest),
                "ahead": when(is_long_enough, ahead),
            }
        )
        .select(*_SEQUENCE_KEY, "line", "rank", "is_short", "shortest", "ahead")
    )


def _find_duplicate_boilerplate(
    lines: DataFrame, min_documents: int, scratch: Scratch
) -> DataFrame:
    """The place of every copy but the first of each line that at least ``min_documents`` documents hold."""
    place = struct(*_DOCUMENT_KEY, "line")
    holders = lines.groupBy("rank", *_DOCUMENT_KEY).agg(
        F.min("line").alias("line"), count("*").alias("count")
    )
    sizes = count("*").alias("holders"), F.sum("count").alias("count")
    counted = holders.groupBy("rank").agg(F.min(place).alias("first"), *sizes)
    originals = scratch.table(
        counted.filter(col("holders") >= min_documents).drop("holders")
    )
    return (
        broadcast_or_salted_join(lines, originals, ["rank"])
        .filter(place != col("first"))
        .select(*_DOCUMENT_KEY, "line")
    )


def _find_duplicate_runs(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """The place of every line of a tight run whose interval has an earlier member."""
    suffixes = suffixes.filter(isnotnull("ahead"))
    place = struct(*_DOCUMENT_KEY, "line")
    longest = size("ahead")
    # Suffixes of equal rank are one entry, so a passage with millions of copies takes up one row.
    equals = suffixes.groupBy("rank", "shortest", "ahead")
    entries = scratch.table(
        equals.agg(F.min(place).alias("first"), count("*").alias("count"))
    )
    members = scratch.table(
        lcp_intervals(entries.drop("count"), F.sequence("shortest", longest), scratch)
    )
    originals = members.groupBy("length", "interval").agg(
        F.min("first").alias("original"), count("*").alias("size")
    )
    outdone = (
        members.join(
            scratch.table(originals.filter(col("size") > 1)), ["length", "interval"]
        )
        .filter(col("first") != col("original"))
        .groupBy("rank")
        .agg(F.max("length").alias("outdone"))
    )
    verdicts = scratch.table(
        entries.select("rank", "first", "count").join(outdone, "rank", "left")
    )
    copied = when(place == col("first"), col("outdone")).otherwise(longest)
    covered = F.sequence("line", col("line") + copied - 1)
    return salted_join(suffixes, verdicts, ["rank"]).select(
        *_DOCUMENT_KEY, explode(covered).alias("line")
    )


def _delete_lines(text: Column, deleted: Column) -> Column:
    def join_others(lines: Column) -> Column:
        kept = array_except(F.sequence(lit(0), size(lines) - 1), deleted)
        return array_join(transform(kept, lambda line: lines[line]), "\n")

    return let(split(text, "\n"), join_others)


def _runs(lines: Column, rule: str) -> Column:
    """The runs of consecutive numbers in a sorted array."""
    starts = F.filter(
        lines, lambda line, index: ~get(lines, index - 1).eqNullSafe(line - 1)
    )
    ends = F.filter(
        lines, lambda line, index: ~get(lines, index + 1).eqNullSafe(line + 1)
    )

    def run(top: Column, end: Column) -> Column:
        return struct(
            top.alias("start"), (end - top + 1).alias("length"), lit(rule).alias("rule")
        )

    return zip_with(starts, ends, run)
