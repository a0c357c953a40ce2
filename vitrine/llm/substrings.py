"""Substring deduplication using relative Lempel-Ziv parsing.

Each document is factorized against all preceding text. An exact duplicate of an earlier document is a single factor.
For all other documents, the reference text is partitioned into blocks by content, so each passage is sent only to
the block where it can match:

1. A window's *anchor* is the minimum hash of its word n-grams, so identical windows have the same anchor.
   A *passage* is a run of consecutive windows that share an anchor. An anchor that occurs only once has no match.
2. The remaining passages are partitioned into blocks by anchor. Each block indexes its windows by their exact
   words and greedily factorizes each passage against the preceding ones.
3. When a factor ends, the windows that cross its boundary are looked up again. Factors may therefore overlap, and
   together they cover exactly the windows that have an earlier occurrence.
4. The passages of a skewed anchor are sharded across several blocks. The first occurrence of each window in a shard
   is then compared in a second pass, partitioned by the window's words.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from vitrine.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches_by_bytes,
    sliding_window_reduce,
    split_words,
    string_bytes,
)
from vitrine.llm.corpus import select_doc_texts
from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import stage_with_stats, stage

ANCHOR_WORDS = 8
PASSAGE_WINDOWS = 64
# Limit each anchor to a fraction of a block, since several anchors can hash to the same block.
SHARDS_PER_BLOCK = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

POSITION_COLUMNS = ["doc_id", "version", "start"]
FACTOR_COLUMNS = [*POSITION_COLUMNS, "length", "source_doc_id", "source_start"]
PASSAGE_SCHEMA = (
    "doc_id long, version long, start long, words string, anchor long, shares long"
)
# A parsed row holds either a factor or the ``words`` of a window whose source may be in another block.
PARSED_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in FACTOR_COLUMNS), ("words", pa.string())]
)


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = 20, passages_per_block: int = 8192
) -> DataFrame:
    """Remove every word covered by a sequence of ``window_size`` words that also occurs earlier in the corpus.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets (end exclusive)
    and the remaining ``text`` with its original whitespace. "Earlier" means a smaller id, or an earlier start in the
    same document, and is evaluated on the input. Words are compared without normalisation.

    Null, empty and short texts have nothing removed, and long texts are not truncated. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by hash. Rows with a null id are
    returned but excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    factor_set = F.collect_set(F.struct("version", "start", "length")).alias("factors")
    factors = (
        find_duplicate_factors(docs, window_size, passages_per_block)
        .groupBy(_row_hash())
        .agg(factor_set)
    )

    def remove_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_factor_words, split_batches_by_bytes(batches, "text"))

    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return (
        _with_version_and_hash(docs)
        .join(factors, "row_hash", "left")
        .mapInArrow(remove_words, schema)
    )


def find_duplicate_factors(
    docs: DataFrame, window_size: int = 20, passages_per_block: int = 8192
) -> DataFrame:
    """Return the position, length and earlier source of each factor of at least ``window_size`` words.

    The columns are ``doc_id``, ``version`` (the text's hash), ``start``, ``length``, ``source_doc_id`` and
    ``source_start``. Offsets and lengths are in words. Each block holds about ``passages_per_block`` passages.
    """
    versioned = _with_version_and_hash(docs)
    originals, duplicate_factors = _split_exact_duplicates(
        _compute_anchors(versioned, window_size)
    )
    anchors = originals.select(_row_hash(), F.explode("anchors").alias("anchor"))
    n_shards = F.ceil(F.col("count") / max(1, passages_per_block // SHARDS_PER_BLOCK))
    repeated_anchors = stage_with_stats(
        anchors.groupBy("anchor")
        .count()
        .where("count > 1")
        .withColumn("shares", n_shards),
        passages=F.sum("count"),
        crowded=F.sum(F.when(F.col("shares") > 1, F.col("count"))),
    )
    n_passages, n_skewed = (
        repeated_anchors.figures[name] or 0 for name in ("passages", "crowded")
    )
    # Both join sides read directly from their shuffles, so adaptive query execution can split skewed partitions.
    by_row = anchors.join(repeated_anchors.rows.hint("merge"), "anchor").groupBy(
        "row_hash"
    )
    marked = versioned.join(
        by_row.agg(F.collect_set(F.struct("anchor", "shares")).alias("marks")),
        "row_hash",
        "left",
    )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked_batches = (
            batch.filter(batch["marks"].is_valid())
            for batch in split_batches_by_bytes(batches, "text")
        )
        return (
            _extract_marked_passages(batch, window_size)
            for batch in marked_batches
            if len(batch)
        )

    def factorize(passages: DataFrame, partition_key: Column, n_rows: int) -> DataFrame:
        n_blocks = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_rows / passages_per_block),
        )
        by_block = (
            passages.withColumn("block", F.pmod(partition_key, F.lit(n_blocks)))
            .drop("anchor")
            .groupBy("block")
        )
        return by_block.applyInArrow(
            lambda block: _factorize_block(block, window_size),
            from_arrow_schema(PARSED_SCHEMA),
        )

    salt = F.pmod(F.xxhash64(*POSITION_COLUMNS), "shares")
    parsed = factorize(
        marked.mapInArrow(extract_passages, PASSAGE_SCHEMA),
        F.xxhash64("anchor", salt),
        n_passages,
    )
    if n_skewed:
        partition_key = F.when(
            F.isnull("words"), F.xxhash64(*POSITION_COLUMNS)
        ).otherwise(F.xxhash64("words"))
        parsed = factorize(
            parsed.withColumn("shares", F.lit(1)),
            partition_key,
            n_passages + n_skewed * window_size // 2,
        )
    return parsed.select(FACTOR_COLUMNS).unionByName(duplicate_factors)


class Windows:
    """Sliding windows over the ``words`` of a batch of texts, each with a ``row``, ``first_word`` and ``anchor``."""

    def __init__(self, texts: pa.Array, window_size: int):
        self.words, self.bounds = split_words(texts)
        encoded = self.words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self.runs = hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]
        for offset in range(1, min(ANCHOR_WORDS, window_size)):
            self.runs = self.runs[:-1] * HASH_MULTIPLIER + hashes[offset:]
        self.runs_per_window = max(1, window_size - ANCHOR_WORDS + 1)
        window_counts = np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        self.row, self.first_word = parent_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )
        self.anchor = sliding_window_reduce(
            np.minimum, self.runs, self.runs_per_window
        )[self.first_word].view(np.int64)

    def occurrences(self) -> pa.Array:
        """Return each text's anchors, with one entry per position whose n-gram hash is the minimum of some window."""
        min_hashes = np.zeros(len(self.runs) + self.runs_per_window - 1, np.uint64)
        min_hashes[self.first_word + self.runs_per_window - 1] = self.anchor.view(
            np.uint64
        )
        positions = np.flatnonzero(
            self.runs
            == sliding_window_reduce(np.maximum, min_hashes, self.runs_per_window)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self.bounds), self.runs[positions].view(np.int64)
        )

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and the window count of each passage."""
        is_group_start = np.ones(len(self.row), bool)
        is_group_start[1:] = (self.anchor[1:] != self.anchor[:-1]) | (
            self.row[1:] != self.row[:-1]
        )
        group_starts = np.flatnonzero(is_group_start)
        passage_counts = -(
            -np.diff(group_starts, append=len(is_group_start)) // PASSAGE_WINDOWS
        )
        passage_starts = np.repeat(
            group_starts, passage_counts
        ) + PASSAGE_WINDOWS * concat_ranges(0, passage_counts)
        return passage_starts, np.diff(passage_starts, append=len(is_group_start))


def _with_version_and_hash(docs: DataFrame) -> DataFrame:
    return (
        select_doc_texts(docs)
        .withColumn("version", F.xxhash64("text"))
        .select("*", _row_hash())
    )


def _row_hash() -> Column:
    """Return the key for grouping and joining per-row results. Unlike the id, it avoids skew on shared or null ids."""
    return F.xxhash64("doc_id", "version").alias("row_hash")


def _compute_anchors(docs: DataFrame, window_size: int) -> DataFrame:
    """Stage the ``digest``, ``length`` and ``anchors`` of each document with a non-null id and at least one window."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            windows = Windows(batch["text"], window_size)
            with_length = batch.drop_columns("text").append_column(
                "length", pa.array(np.diff(windows.bounds))
            )
            yield with_length.append_column("anchors", windows.occurrences())

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    docs_with_id = docs.dropna(subset="doc_id").select(
        "doc_id", "version", digest, "text"
    )
    schema = (
        "doc_id long, version long, digest binary, length long, anchors array<long>"
    )
    return stage(
        docs_with_id.mapInArrow(extract_anchors, schema).where(
            F.col("length") >= window_size
        )
    )


def _split_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest documents for each distinct text, and a whole-document factor for each later duplicate."""
    id_ranges = docs.groupBy("digest").agg(
        F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last")
    )
    with_source = lookup_join(
        docs,
        id_ranges.where("source_doc_id < last"),
        ["digest"],
        "left",
        spread_by=["doc_id"],
    )
    is_duplicate = F.coalesce(F.col("source_doc_id") < F.col("doc_id"), F.lit(False))
    duplicate_factors = with_source.where(is_duplicate).withColumns(
        {"start": F.lit(0), "source_start": F.lit(0)}
    )
    return with_source.where(~is_duplicate), duplicate_factors.select(FACTOR_COLUMNS)


def _extract_marked_passages(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the passages whose anchor appears in the ``marks`` column."""
    windows = Windows(batch["text"], window_size)
    marks = batch["marks"].flatten()
    starts, window_counts = windows.passages()
    mark_index = pc.index_in(windows.anchor[starts], marks.field("anchor"))
    starts = starts[np.asarray(mark_index.is_valid())]
    window_counts = window_counts[np.asarray(mark_index.is_valid())]
    row = windows.row[starts]
    first_word = windows.first_word[starts]
    columns = {
        "doc_id": batch["doc_id"].take(row),
        "version": batch["version"].take(row),
        "start": first_word - windows.bounds[row],
        "words": _join_words(
            windows.words, first_word, window_counts + window_size - 1
        ),
        "anchor": windows.anchor[starts],
        "shares": marks.field("shares").take(mark_index.drop_null()),
    }
    return pa.record_batch(columns)


def _join_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.cast(pa.string()).take(concat_ranges(starts, lengths)),
    )
    return pc.binary_join(word_lists, " ")


def _factorize_block(block: pa.Table, window_size: int) -> pa.Table:
    """Factorize a block's passages against each other. Rows that are already factors pass through unchanged."""
    parsed = [PARSED_SCHEMA.empty_table(), block.filter(block["words"].is_null())]
    passages = block.filter(block["words"].is_valid()).sort_by(
        [(name, "ascending") for name in POSITION_COLUMNS]
    )
    if len(passages):
        positions = np.stack([passages[name].to_numpy() for name in POSITION_COLUMNS])
        passages = passages.filter(
            np.append(True, (positions[:, 1:] != positions[:, :-1]).any(axis=0))
        )
        words, bounds = split_words(passages["words"].combine_chunks())
        window_counts = np.diff(bounds) - window_size + 1
        passage_ids = parent_indices(window_counts)
        first_word = concat_ranges(bounds[:-1], window_counts)
        doc_id, version, n_shards = (
            passages[name].to_numpy()[passage_ids]
            for name in ("doc_id", "version", "shares")
        )
        start = concat_ranges(passages["start"].to_numpy(), window_counts)
        source, is_factor_start = _find_greedy_sources(
            _assign_window_ids(words, first_word, window_size), window_counts
        )

        def build_table(selection: np.ndarray, **columns: object) -> pa.Table:
            return pa.table(
                {
                    "doc_id": doc_id[selection],
                    "version": version[selection],
                    "start": start[selection],
                    **columns,
                }
            )

        length = (
            np.bincount(np.cumsum(is_factor_start)[source >= 0] - 1) + window_size - 1
        )
        factor_source = source[is_factor_start]
        parsed.append(
            build_table(
                is_factor_start,
                length=length,
                source_doc_id=doc_id[factor_source],
                source_start=start[factor_source],
            )
        )
        unmatched = np.flatnonzero((source < 0) & (n_shards > 1))
        parsed.append(
            build_table(
                unmatched,
                words=_join_words(
                    words, first_word[unmatched], np.full(len(unmatched), window_size)
                ),
            )
        )
    return (
        pa.concat_tables(parsed, promote_options="permissive")
        .select(PARSED_SCHEMA.names)
        .cast(PARSED_SCHEMA)
    )


def _assign_window_ids(
    words: pa.Array, first_word: np.ndarray, window_size: int
) -> np.ndarray:
    """Assign dense, zero-based ids such that two windows share an id if and only if their words are identical."""
    codes = np.ascontiguousarray(
        sliding_window_view(words.dictionary_encode().indices.to_numpy(), window_size)[
            first_word
        ]
    )
    window_keys = pa.Array.from_buffers(
        pa.binary(codes.itemsize * window_size), len(codes), [None, pa.py_buffer(codes)]
    )
    return window_keys.dictionary_encode().indices.to_numpy()


def _find_greedy_sources(
    window_ids: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's earlier source (-1 if none) and whether the window starts a factor.

    All passages are processed in lockstep. A factor is extended while its source keeps matching. On a mismatch, the
    window crossing the factor's boundary is looked up in the index of first occurrences.
    """
    first_occurrence = np.unique(window_ids, return_index=True)[1][window_ids]
    passage_ids = parent_indices(window_counts)
    passage_starts = lengths_to_offsets(window_counts)[:-1]
    source = np.where(
        first_occurrence < np.arange(len(window_ids)), first_occurrence, -1
    )
    is_factor_start = source >= 0
    for step in range(1, window_counts.max()):
        current = passage_starts[window_counts > step] + step
        current = current[source[current - 1] >= 0]
        next_source = source[current - 1] + 1
        can_extend = (passage_ids[next_source] == passage_ids[next_source - 1]) & (
            window_ids[next_source] == window_ids[current]
        )
        source[current[can_extend]], is_factor_start[current[can_extend]] = (
            next_source[can_extend],
            False,
        )
    return source, is_factor_start


def _remove_factor_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the words covered by ``factors`` from each text, along with their trailing whitespace."""
    data, byte_bounds = string_bytes(batch["text"])
    is_space = WHITE_SPACE[data]
    follows_space = np.append(True, is_space)
    follows_space[byte_bounds] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    word_bounds = np.searchsorted(word_starts, byte_bounds)
    word_rows = parent_indices(np.diff(word_bounds))

    factors = batch["factors"].flatten()
    row = parent_indices(batch["factors"].value_lengths().fill_null(0).to_numpy())
    same_version = (
        factors.field("version").to_numpy() == batch["version"].to_numpy()[row]
    )
    starts = (word_bounds[row] + factors.field("start").to_numpy())[same_version]
    is_removed = _coverage_mask(
        starts,
        starts + factors.field("length").to_numpy()[same_version],
        len(word_starts),
    )

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = (
        is_removed[1:] & is_removed[:-1] & (word_rows[1:] == word_rows[:-1])
    )
    span_start = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_end = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    row = word_rows[span_start]
    span_bounds = np.searchsorted(row, np.arange(len(batch) + 1))
    start_byte = word_starts[span_start]
    end_byte = np.minimum(
        np.append(word_starts, len(data))[span_end], byte_bounds[row + 1]
    )
    output_bounds = pa.array(
        byte_bounds - lengths_to_offsets(end_byte - start_byte)[span_bounds], pa.int32()
    )
    output_data = pa.py_buffer(
        np.delete(data, concat_ranges(start_byte, end_byte - start_byte))
    )
    spans = pa.StructArray.from_arrays(
        [span_start - word_bounds[row], span_end - word_bounds[row]], ["start", "end"]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(word_bounds),
        "n_removed": np.diff(lengths_to_offsets(span_end - span_start)[span_bounds]),
        "spans": pa.ListArray.from_arrays(span_bounds, spans),
        "text": pa.StringArray.from_buffers(
            len(batch), output_bounds.buffers()[1], output_data
        ),
    }
    return pa.record_batch(columns)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    depth = np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )
    return depth[:-1] > 0
