"""Test the secret scan against Python regexes and brute-force sliding-window entropy. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from forgelake.llm import queries
from forgelake.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import make_documents_df, uses_python_workers
from tests.samples import column, rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
MIXED_LETTERS = string.ascii_letters + "+/"
RANDOM_KEY = "q7Zp2LxV9sKd4TmB8wRy1NcF6hJg3EuA"


def compute_max_entropy(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size]).values()
        for start in range(len(text) - window_size + 1)
    )
    return max(
        (
            -sum(n / window_size * math.log2(n / window_size) for n in counts)
            for counts in window_counts
        ),
        default=None,
    )


def find_secrets_brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    spans += [
        (kind, *match.span())
        for kind, alphabet, window_size, min_bits in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(alphabet)}]{{{window_size},}}", text or ""
        )
        if compute_max_entropy(match[0], window_size) >= min_bits
        and not any(
            regex.search(allow_pattern, match[0])
            for allow_pattern in ALLOW_LIST.values()
        )
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts, **options):
    secrets_per_doc = column(
        scan_secrets(make_documents_df(spark, enumerate(texts)), **options),
        "secrets",
        by="doc_id",
    )
    return [
        [tuple(secret.values()) for secret in secrets] for secrets in secrets_per_doc
    ]


def test_query_matches_reference_sql_and_brute_force(spark, corpus, database):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    spans_df = queries.secret_spans(spark, corpus)
    result = spans_df.toArrow()
    assert_same_rows(
        result.drop_columns(["base_sha256", "spans"]),
        database,
        queries.SECRET_COUNTS_SQL,
    )
    texts = dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    for row in result.to_pylist():
        spans = find_secrets_brute_force(texts[row["doc_id"]])
        pattern_spans = format_spans(span for span in spans if span[0] in PATTERNS)
        assert (row["spans"], row["base_sha256"]) == (
            format_spans(spans),
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
        )
    assert not uses_python_workers(spans_df)


def test_spans_match_brute_force_on_dense_long_and_edge_case_texts(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_KEY",
        "paſſword",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "B7" * 4,
        "abc",
        RANDOM_KEY,
    ]
    parts += [rng.randbytes(6).hex() for _ in range(4)]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(150)]
    texts += [
        None,
        "",
        "token=token:abcdefgh",
        "token=abcde",
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts += [
        "é " * 500_000 + "secret=123456",
        "passwd:abcdef " * 20_000,
        "a1" * 20_000 + RANDOM_KEY,
    ]
    assert run_secret_scan(spark, texts) == [
        find_secrets_brute_force(text) for text in texts
    ]


def test_incremental_peak_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(string.hexdigits[: rng.randint(1, 22)], k=size))
        for size in range(60)
    ]
    entropy_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "bits", peak_entropy(col("text"), string.hexdigits, 8)
    )
    assert column(entropy_df, "bits", by="doc_id") == pytest.approx(
        [compute_max_entropy(text, 8) for text in texts], abs=1e-9
    )


@pytest.mark.parametrize(
    "letters",
    ["abcdef", "ABCDEF", string.ascii_lowercase, string.ascii_uppercase, MIXED_LETTERS],
)
def test_entropy_alone_detects_nearly_all_random_keys(spark, letters):
    rng = random.Random(3)
    lengths = (24, 32, 40)
    keys_per_length = 300
    # These keys are synthetic test data.
    keys = [
        "".join(rng.choices(letters + string.digits, k=length))
        for length in lengths
        for _ in range(keys_per_length)
    ]
    detected_by_length = Counter(
        len(key)
        for key, spans in zip(
            keys, run_secret_scan(spark, keys, patterns=()), strict=True
        )
        if spans
    )
    assert (
        min(detected_by_length[length] for length in lengths) >= 0.93 * keys_per_length
    )


def test_allow_list_suppresses_entropy_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "7c9e6679-7425-40de-b44b-e07fc1f90a83",
        f"sha256-{RANDOM_KEY}",
        "quicklyFetchJumboWaxedPrizeBagsByVendor",
        string.ascii_letters + string.digits,
        "31415926535897932384626",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert run_secret_scan(spark, [*false_positives, RANDOM_KEY]) == [[]] * 6 + [
        [("entropy_mixed", 0, 32)]
    ]
    assert all(run_secret_scan(spark, false_positives[1:], allow=()))
    assert run_secret_scan(spark, [f"token={RANDOM_KEY}"], allow=["."]) == [
        [("assign", 0, 38)]
    ]


def test_scan_preserves_all_rows_and_handles_empty_input(spark):
    assert (
        rows(
            scan_secrets(make_documents_df(spark, [(None, None)] * 2)),
            "doc_id",
            "secrets",
        )
        == [(None, [])] * 2
    )
    assert rows(scan_secrets(make_documents_df(spark, []))) == []
