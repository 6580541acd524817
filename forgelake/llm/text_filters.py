"""Five lightweight document quality filters, evaluated independently so that their overlap can be audited."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from forgelake.llm.frames import let
from forgelake.operators.skew import lookup_join
from forgelake.sources.scratch import materialize

FLAG_COLUMNS = ("too_short", "repetitive", "shouting", "has_symbol", "is_copy")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TextFilters:
    """Heuristic text filters. Words are split on ASCII whitespace and are case-sensitive. Capitals are A to Z."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbol_pattern: str = "[#$%&*|]"

    def judge(self, documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each row's ``doc_id``, the columns in ``keep``, and the ``FLAG_COLUMNS`` for its full ``text``.

        ``is_copy`` is true if a row with a smaller id has the same text, regardless of that row's other flags.
        Rows with the same id are therefore not duplicates of each other, and null ids are excluded from duplicate
        detection. Null text is treated as empty, and empty input returns no rows. Texts are read once and never
        shuffled: duplicates are detected by SHA-256 digest, and skewed groups are spread across many tasks.
        """
        text = coalesce("text", lit(""))
        passthrough = struct(
            "doc_id", *(name for name in keep if name not in ("doc_id", *FLAG_COLUMNS))
        ).alias("carried")
        digest = unhex(sha2(text, 256)).alias("digest")
        flagged_df = materialize(
            documents.select(
                passthrough, self._verdicts(text).alias("verdicts"), digest
            )
        )
        doc_id = col("carried.doc_id")
        id_ranges_df = flagged_df.groupBy("digest").agg(
            F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
        )
        canonical_df = materialize(
            id_ranges_df.filter(col("first") < col("last")).drop("last")
        )
        is_duplicate = coalesce(doc_id > col("first"), lit(False)).alias("is_copy")
        return lookup_join(flagged_df, canonical_df, ["digest"], "left").select(
            "carried.*", "verdicts.*", is_duplicate
        )

    def _verdicts(self, text: Column) -> Column:
        def build_flags(words: Column) -> Column:
            word_count = size(words).cast("long")
            distinct_count = size(array_distinct(words)).cast("long")
            capital_count = regexp_count(text, lit("[A-Z]")).cast("long")
            char_count = length(text).cast("long")
            return struct(
                (word_count < self.min_words).alias("too_short"),
                (100 * distinct_count < self.min_distinct_percent * word_count).alias(
                    "repetitive"
                ),
                (100 * capital_count > self.max_capital_percent * char_count).alias(
                    "shouting"
                ),
                text.rlike(self.symbol_pattern).alias("has_symbol"),
            )

        return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_flags)
