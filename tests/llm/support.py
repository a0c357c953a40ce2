"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "_key",
    "_shard",
    "anchor",
    "block",
    "count",
    "fingerprint",
    "hash",
    "host",
    "ids",
    "key",
    "layout",
    "length",
    "list",
    "offset",
    "piece",
    "place",
    "quality",
    "rank",
    "root",
    "row",
    "score",
    "spans",
    "start",
    "version",
    "words",
    "core",
    "cost",
    "digest",
    "dimension",
    "found",
    "leaf",
    "node",
    "partition",
    "position",
    "size",
    "tree",
]


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text of random pseudo-words that varies by seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "co",
        "de",
        "ér",
        "fi",
        "gu",
        "ho",
        "in",
        "ja",
        "ke",
        "lo",
        "mi",
        "ñu",
        "or",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("the caller's") for name in INTERNAL_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, short and very long texts, a duplicate row, a duplicate ID and null IDs."""
    return [
        (-(2**63), prose(900, 30)),
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "Two still WORDS"),
        (905, "😀 İ ß \x00 \x1c é <|endoftext|>"),
        (906, prose(906, 60_000)),
        (907, prose(907, 40)),
        (907, prose(907, 40)),
        (908, prose(908, 40)),
        (908, prose(909, 40)),
        (None, prose(910, 40)),
        (None, prose(911, 40)),
        (None, None),
        (2**63 - 1, "x" * 30_000),
    ]


def unordered(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order for order-insensitive comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
