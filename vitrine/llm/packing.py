"""Token sequence packing using bounded-space online best fit (Csirik and Johnson, 1991).

Each piece is assigned to the open bin with the least free space that fits it. If none fits, a new bin is opened,
closing the fullest bin first if the open bin limit has been reached.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.kernels.batches import group_batches_by_key
from vitrine.llm.arrays import serialise_token_ids, parent_indices, concat_ranges
from vitrine.llm.corpus import select_doc_texts
from vitrine.llm.tokenizing import build_document_encoder
from vitrine.operators.staging import stage_with_stats
from vitrine.schemas import LONG, struct_schema
from vitrine.session import shuffle_partitions

RUNS_PER_SHARD = 2
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only ``end_id``. Each row
    is treated as a document, including duplicates and rows with a null ID. Other columns are ignored.
    """
    encode = build_document_encoder(docs.sparkSession, tokenizer_file, end_id)
    return select_doc_texts(docs).mapInArrow(
        lambda batches: _split_encoded_batches(encode(batches), capacity), PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    open_bins: int = 2048,
    run_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenize, split and pack documents in a single pass without a shuffle.

    Returns the output of ``split_into_pieces`` plus each piece's ``sequence_id`` and ``offset`` in that sequence.

    Each task packs its own partition with its own open bins. It buffers a run of about ``run_tokens`` tokens and
    assigns the pieces by descending length, breaking ties by input order. This leaves roughly one partially filled
    sequence per task. ``pack`` avoids that and also mixes partitions with different document lengths, at the cost of
    shuffling any token IDs in its input.
    """
    encode = build_document_encoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        partition_id = TaskContext.get().partitionId()
        for run in _buffer_runs(
            _split_encoded_batches(encode(batches), capacity), run_tokens
        ):
            lengths, placements = run["length"].to_numpy(), np.empty(
                (len(run), 2), np.int64
            )
            order = np.argsort(-lengths, kind="stable")
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            run = run.append_column(
                "sequence_id", [partition_id << 32 | placements[:, 0]]
            ).append_column("offset", [placements[:, 1]])
            yield from run.to_batches()

    return select_doc_texts(docs).mapInArrow(
        pack_partition, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def pack(pieces: DataFrame, capacity: int = 4096, open_bins: int = 2048) -> DataFrame:
    """Assign each piece from ``split_into_pieces`` a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Pieces are hash-partitioned into runs that fill about ``open_bins`` bins, and each task packs a few runs with
    one set of open bins. Each run is sorted by descending length so that short pieces fill the remaining gaps.
    Ties between pieces are broken by ID, and ties between bins by most recent use. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    length = F.col("length")
    staged = stage_with_stats(
        pieces.drop("sequence_id", "offset"),
        tokens=F.sum(length),
        fitting=F.count_if(length.between(1, capacity)),
    )
    if staged.figures["fitting"] != staged.count:
        raise ValueError(f"every piece must hold between 1 and {capacity} tokens")
    num_runs = math.ceil((staged.figures["tokens"] or 1) / (open_bins * capacity))
    run_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_runs))
    sharded_df = staged.rows.select(
        F.floor(run_id / RUNS_PER_SHARD).alias("shard"),
        run_id.alias("run"),
        "length",
        F.struct("*").alias("row"),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in group_batches_by_key(batches, ["shard"]):
            bins = OpenBins(capacity, open_bins)
            for batch in shard_batches:
                bin_ids, offsets = np.array(
                    [bins.place(length) for length in batch["length"].to_pylist()]
                ).T
                sequence_ids = batch["shard"].to_numpy() << 32 | bin_ids
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "sequence_id": sequence_ids,
                        "offset": offsets,
                    }
                )

    schema = struct_schema(
        row=sharded_df.schema["row"].dataType, sequence_id=LONG, offset=LONG
    )
    num_partitions = min(
        math.ceil(num_runs / RUNS_PER_SHARD), shuffle_partitions(pieces.sparkSession)
    )
    sort_keys = ["shard", "run", F.desc("length"), "row.doc_id", "row.piece"]
    sorted_df = sharded_df.repartitionById(
        num_partitions, F.col("shard").cast("int")
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null and duplicate document IDs are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins.

    ``spaces`` is a bitmask: bit n is set while some open bin has room for exactly n more tokens.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.open, self.opened = 0, 0, 0
        self.bins_by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin ID and the piece's offset in it."""
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.open == self.limit:
                self._take(_lowest_set_bit(self.spaces))
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            self.bins_by_space[free_space - length].append(bin_id)
            self.spaces |= 1 << free_space - length
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self.bins_by_space[free_space].pop()
        if not self.bins_by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id


def _split_encoded_batches(
    encoded: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, doc_offsets in encoded:
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, doc_offsets[-1]
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": serialise_token_ids(token_ids, piece_offsets),
        }
        yield pa.record_batch(columns)


def _buffer_runs(
    batches: Iterable[pa.RecordBatch], run_tokens: int
) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            token_count := token_count + batch["length"].to_numpy().sum()
        ) >= run_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
