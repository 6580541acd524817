"""Language identification by cross-parsing.

A text is greedily split into the longest phrases that occur in a language's reference text, in a single pass over a
suffix automaton of the reference. The phrase count times the bits needed to encode a phrase estimates the text's
cross-entropy (Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences", 1993), and the
language with the lowest cost in bits is predicted.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from forgelake.llm.arrays import sizes_to_offsets
from forgelake.llm.frames import with_struct_fields
from forgelake.llm.tasks import map_texts
from forgelake.llm.words import CharKind, code_points, kind_table, lower_case_table
from forgelake.sources.literals import create_literal_df
from forgelake.sources.scratch import Scratch

UNDETERMINED = "und"

STRETCH, RUN_UP = 512, 64
"""Chunk size and warm-up length, in symbols. Chunks are parsed in parallel, each after a warm-up on the preceding
symbols. Neither affects results: a chunk is reparsed if its warm-up misses the previous chunk's final state."""

# No phrase extends into or past _STOP. It terminates every text and also represents out-of-vocabulary letters.
_STOP, _GAP = 0, 1
_PHRASE_SEPARATOR = 0
_LETTER = r"\p{L}"
_OVERSAMPLING = 2

# Every Nth sampled text is held out of the reference to measure the cost of unseen text in the same language.
_PROBE_EVERY = 5

# Penalty, in phrases, on the unknown-language hypothesis, so that a few unusual words do not trigger it.
_UNCERTAINTY_PHRASES = 6


class SuffixAutomaton:
    """The minimal automaton whose paths are exactly the substrings of a reference (Blumer et al., 1985).

    The transition table is compressed by row displacement (Tarjan and Yao, "Storing a Sparse Table", 1979),
    so its size does not grow with the alphabet. A state is identified by its row offset, and each slot is labelled
    with the symbol of its transition.
    """

    def __init__(self, reference: np.ndarray, alphabet_size: int):
        self.bits_per_phrase = math.log2(len(reference) + alphabet_size)
        root_edges, *rows = self._build(reference.tolist())
        states = np.array([_PHRASE_SEPARATOR, *self._interlock(rows)], np.int32)
        edges = [
            (source, *edge)
            for source, outgoing in enumerate(rows, start=1)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edges, np.int32).reshape(-1, 3).T
        self._labels, self._targets = np.full(
            (2, states[-1] + alphabet_size), -1, np.int32
        )
        self._labels[states[sources] + symbols] = symbols
        self._targets[states[sources] + symbols] = states[targets]
        self._fresh = states[
            [root_edges.get(symbol, 0) for symbol in range(alphabet_size)]
        ]

    @staticmethod
    def _build(reference: list[int]) -> list[dict[int, int]]:
        edges, links, lengths = [{}], [-1], [0]

        def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
            edges.append(outgoing)
            links.append(link)
            lengths.append(length)
            return len(edges) - 1

        last = 0
        for symbol in reference:
            state = last
            last = add_state({}, 0, lengths[last] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state < 0:
                continue
            links[last] = target = edges[state][symbol]
            if lengths[target] > lengths[state] + 1:
                links[last] = links[target] = clone = add_state(
                    dict(edges[target]), links[target], lengths[state] + 1
                )
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = links[state]
        return edges

    @staticmethod
    def _interlock(rows: list[dict[int, int]]) -> list[int]:
        """Return increasing, collision-free row offsets. ``occupied`` is a bitmask of the slots from the offset on."""
        offsets = []
        offset = _PHRASE_SEPARATOR
        occupied = 0
        for outgoing in rows:
            row_mask = sum(1 << symbol for symbol in outgoing)
            offset, occupied = offset + 1, occupied >> 1
            while occupied & row_mask:
                offset, occupied = offset + 1, occupied >> 1
            occupied |= row_mask
            offsets.append(offset)
        return offsets

    def phrase_starts(self, chunks: np.ndarray) -> np.ndarray:
        """Flag where each longest match starts in ``to_chunk_matrix`` output. An unknown symbol is its own phrase."""
        starts = np.empty(chunks.shape, bool)
        num_chunks = chunks.shape[1]
        entry_states = states = np.full(num_chunks, _PHRASE_SEPARATOR, np.int32)
        for row, symbols in enumerate(chunks):
            entry_states = states if row == RUN_UP else entry_states
            slots = states + symbols
            np.not_equal(self._labels.take(slots), symbols, out=starts[row])
            states = np.where(
                starts[row], self._fresh.take(symbols), self._targets.take(slots)
            )
        for index in np.flatnonzero(entry_states[1:] != states[:-1]) + 1:
            while index < num_chunks and entry_states[index] != states[index - 1]:
                entry_states[index] = states[index - 1]
                starts[RUN_UP:, index], states[index] = self._parse(
                    chunks[RUN_UP:, index], int(entry_states[index])
                )
                index += 1
        return starts[RUN_UP:].T.ravel()

    def _parse(self, symbols: np.ndarray, state: int) -> tuple[list[bool], int]:
        labels = self._labels.data
        targets = self._targets.data
        root_targets = self._fresh.data
        starts = []
        for symbol in symbols.tolist():
            starts.append(labels[state + symbol] != symbol)
            state = root_targets[symbol] if starts[-1] else targets[state + symbol]
        return starts, state

    def bits(self, chunks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cost of each text in bits, excluding its trailing stop symbol."""
        phrase_counts = (
            np.diff(np.flatnonzero(self.phrase_starts(chunks)).searchsorted(offsets))
            - 1
        )
        return phrase_counts * self.bits_per_phrase


@dataclass(frozen=True)
class Alphabet:
    """The lowercase ``letters`` seen in training, as sorted code points. Their symbol ids start after ``_GAP``."""

    letters: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        points = np.array(
            [ord(character) for character in set().union(*texts)], np.uint32
        )
        return cls(
            np.unique(lower_case_table()[points[kind_table()[points] >= CharKind.MARK]])
        )

    def __len__(self) -> int:
        return _GAP + 1 + len(self.letters)

    def __reduce__(self) -> tuple:
        return Alphabet, (self.letters,)

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode lowercased texts with one gap between words. Return the symbols, offsets and a has-letter mask."""
        points, offsets = code_points(texts)
        symbols = self._symbols[points]
        symbols[offsets[1:] - 1] = _STOP
        mask = symbols != _GAP
        mask[1:] |= symbols[:-1] != _GAP
        has_letter = (
            np.maximum.reduceat(kind_table()[points], offsets[:-1]) >= CharKind.LETTER
        )
        return (
            symbols[mask],
            sizes_to_offsets(np.add.reduceat(mask, offsets[:-1], dtype=np.int32)),
            has_letter,
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        symbol_ids = np.full(len(kind_table()), _STOP, np.min_scalar_type(-len(self)))
        symbol_ids[self.letters] = np.arange(_GAP + 1, len(self))
        return np.where(
            kind_table() >= CharKind.MARK, symbol_ids[lower_case_table()], _GAP
        )


class LanguageProfile(NamedTuple):
    """A language's automaton. Text costing over ``foreign_rate`` bits per symbol is more likely in another language."""

    automaton: SuffixAutomaton
    foreign_rate: float

    @classmethod
    def learn(cls, texts: Sequence[str], alphabet: Alphabet) -> Self:
        """Fit a profile, with ``foreign_rate`` midway between the rates of held-out text and the shuffled reference."""
        holdout = texts[_PROBE_EVERY - 1 :: _PROBE_EVERY]
        reference = np.maximum(
            alphabet.spell(pa.array([text for text in texts if text not in holdout]))[
                0
            ],
            _GAP,
        )
        automaton = SuffixAutomaton(reference, len(alphabet))

        def median_rate(symbols: np.ndarray, offsets: np.ndarray) -> float:
            return np.median(
                automaton.bits(to_chunk_matrix(symbols), offsets)
                / np.maximum(np.diff(offsets) - 1, 1)
            )

        shuffled = np.append(np.random.default_rng(0).permutation(reference), _STOP)
        baseline_rate = median_rate(shuffled, sizes_to_offsets([len(shuffled)]))
        holdout_rate = (
            median_rate(*alphabet.spell(pa.array(holdout))[:2])
            if holdout
            else automaton.bits_per_phrase
        )
        return cls(automaton, max(holdout_rate, (holdout_rate + baseline_rate) / 2))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language over a shared alphabet."""

    alphabet: Alphabet
    languages: dict[str, LanguageProfile]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = 320,
        sample_chars: int = 160_000,
        max_languages: int = 500,
    ) -> Self:
        """Train on the full ``text`` and the ``lang`` of a bounded sample of rows.

        Each language's sample has up to ``sample_rows`` distinct texts totalling at most ``sample_chars`` characters,
        or its shortest text if none fits. Sampling is by text hash, so it is independent of row order. Rows with a
        null language, or a text that is null or has no letters, are ignored. Each task holds about 3 MB per
        language, so exceeding ``max_languages`` raises ``ValueError`` rather than silently dropping languages.
        """
        labelled = labelled.select(
            "lang",
            xxhash64("text").alias("draw"),
            F.length("text").alias("chars"),
            "text",
        )
        with Scratch(labelled.sparkSession) as scratch:
            eligible = labelled.filter(isnotnull("lang") & col("text").rlike(_LETTER))
            sample_keys = _sample_training_texts(
                scratch.table(eligible.drop("text").distinct()),
                sample_rows,
                sample_chars,
                max_languages,
            )
        sample_keys_df = broadcast(
            create_literal_df(
                labelled.sparkSession, sample_keys, "lang string, draw long"
            )
        )
        samples = defaultdict(list)
        for row in sorted(
            labelled.join(sample_keys_df, ["lang", "draw"], "left_semi")
            .distinct()
            .collect()
        ):
            samples[row.lang].append(row.text)
        return cls.of_samples(samples)

    @classmethod
    def of_samples(cls, samples: Mapping[str, Sequence[str]]) -> Self:
        """Train on a mapping from language to distinct texts."""
        alphabet = Alphabet.of([text for texts in samples.values() for text in texts])
        return cls(
            alphabet,
            {
                lang: LanguageProfile.learn(samples[lang], alphabet)
                for lang in sorted(samples)
            },
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, computed only from the full, untruncated ``text``.

        The score is the predicted language's posterior probability against the other languages and an unknown
        language, so it is low for very short texts and unseen languages. Ties go to the language that sorts
        first. A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
        languages. Rows are scored independently, so duplicate rows are preserved and an empty table stays empty.
        """
        return with_struct_fields(documents, self._verdict(documents.sparkSession))

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to documents scoring above ``min_score``, or to those with a letter if the model has no languages."""
        if not self.languages:
            return documents.filter(col("text").rlike(_LETTER))
        return documents.filter(
            self._verdict(documents.sparkSession)["score"] > min_score
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict ``lang_pred`` and ``score`` for a batch of non-null texts."""
        labels = np.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            symbols, offsets, has_letter = self.alphabet.spell(texts)
            chunks = to_chunk_matrix(symbols)
            automata, foreign_rates = zip(*self.languages.values(), strict=True)
            bits = np.array([automaton.bits(chunks, offsets) for automaton in automata])
            best = bits.argmin(axis=0)
            penalties = _UNCERTAINTY_PHRASES * np.array(
                [automaton.bits_per_phrase for automaton in automata]
            )
            unknown_bits = (
                np.take(foreign_rates, best) * (np.diff(offsets) - 1) + penalties[best]
            )
            log_evidence = np.logaddexp2.reduce(
                bits.min(axis=0) - np.array([*bits, unknown_bits]), axis=0
            )
            predictions = np.where(has_letter, best, -1)
            scores = np.where(has_letter, np.exp2(-log_evidence), 0.0)
        return pa.StructArray.from_arrays(
            [labels[predictions], scores], ["lang_pred", "score"]
        )

    def _verdict(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark,
            lambda texts: model.value.judge(texts),
            "lang_pred string, score double",
        )


def to_chunk_matrix(symbols: np.ndarray) -> np.ndarray:
    """Split symbols into a matrix with one chunk per column, each prefixed with its warm-up symbols."""
    padded = np.pad(
        symbols, (RUN_UP, STRETCH - len(symbols) % STRETCH), constant_values=_STOP
    )
    return np.ascontiguousarray(
        sliding_window_view(padded, RUN_UP + STRETCH)[::STRETCH].T
    )


def _sample_training_texts(
    texts: DataFrame, sample_rows: int, sample_chars: int, max_languages: int
) -> list[tuple[str, int]]:
    """Return the training sample's ``(lang, draw)`` keys. Texts using much of the character budget are picked last."""
    fits_budget = col("chars") <= sample_chars
    aggs = count_if(fits_budget).alias("fitting"), F.min(struct("chars", "draw"))[
        "draw"
    ].alias("shortest")
    languages = texts.groupBy("lang").agg(*aggs).take(max_languages + 1)
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} different languages")
    language_stats = create_literal_df(
        texts.sparkSession, languages, "lang string, fitting long, shortest long"
    )
    is_sampled = pmod("draw", greatest("fitting", lit(1))) < _OVERSAMPLING * sample_rows
    candidates = (
        texts.join(broadcast(language_stats), "lang")
        .filter(fits_budget & is_sampled)
        .collect()
    )
    selected = defaultdict(list)
    used_chars = defaultdict(int)
    for row in sorted(
        candidates, key=lambda row: (max(row.chars, sample_chars // 64), row.draw)
    ):
        if (
            len(selected[row.lang]) < sample_rows
            and used_chars[row.lang] + row.chars <= sample_chars
        ):
            selected[row.lang].append(row.draw)
            used_chars[row.lang] += row.chars
    return [
        (stats.lang, text_hash)
        for stats in languages
        for text_hash in selected[stats.lang] or [stats.shortest]
    ]
