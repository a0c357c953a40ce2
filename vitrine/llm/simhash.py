"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, 2018): split a fingerprint's bits into a ring of m segments. If two
fingerprints differ in at most d bits, there is a starting segment from which every chain of l consecutive segments
differs in at most l * d / m bits. Chains with a distance limit of zero or one define the bucket keys. Longer
chains prune the candidate pairs within a bucket, and the longest is the full Hamming distance check.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.components import connected_components
from vitrine.llm.corpus import (
    wrap_with_row_key,
    row_key,
    sanitise_text,
    drop_by_row_keys,
)
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import first_per_key
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.session import rows_per_task

ALL_BITS = (1 << 64) - 1
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
BUCKET_KEY = ["start", "mask", "bits"]


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits; no such pair is missed.
    Null and empty texts have fingerprint zero and are clustered normally. Long texts are not truncated. Duplicate
    rows each get a result row. Rows with a null id are clustered too, but ``component_id`` is null only if every id
    in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    return clusters.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, preserving all columns."""
    clusters = _assign_components(docs, shingle_words, max_distance, bucket_limit)
    duplicates = stage(
        clusters.groupBy("key", "keeper").count().filter("key != keeper OR count > 1")
    )
    unique_docs = drop_by_row_keys(docs, duplicates.select("key"))
    tied_keys = stage_with_stats(duplicates.filter("key = keeper").select("key"))
    if not tied_keys.count:
        return unique_docs
    tied_rows = lookup_join(
        wrap_with_row_key(docs), tied_keys, ["key"], "left_semi", spread_by=["key"]
    )
    return unique_docs.union(
        first_per_key(tied_rows, ["key"], [F.xxhash64(F.to_json("row"))]).select(
            "row.*"
        )
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text: the bitwise majority of its ASCII-lowercased shingles' XXH64 hashes."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(scalar.as_py(), shingle_words)
            for scalar in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(text)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all pairs within ``max_distance`` bits.

    Fingerprints are deduplicated first. Buckets larger than ``bucket_limit`` are split using a new ring over their
    unmasked bits, which reduces skew from large groups of near-duplicates without missing any match.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    spark = fingerprints.sparkSession
    distinct = stage_with_stats(fingerprints.select("fingerprint").distinct())
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for start, mask in key_masks(ALL_BITS, max_distance)
    ]
    entries = distinct.rows.select("fingerprint", F.inline(F.array(keys)))
    n_rows = distinct.count
    final_entries = []
    while True:
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        is_splittable = F.bit_count(F.bitwise_not("mask")) > _segment_count(
            max_distance
        )
        bucket_sizes = (
            entries.groupBy(BUCKET_KEY)
            .count()
            .filter((F.col("count") > bucket_limit) & is_splittable)
        )
        oversized = stage_with_stats(
            bucket_sizes, members=F.sum("count"), masks=F.collect_set("mask")
        )
        final_entries.append(
            lookup_join(entries, oversized, BUCKET_KEY, "left_anti")
            if oversized.count
            else entries
        )
        if not oversized.count:
            break
        n_rows += oversized.figures["members"]
        entries_to_split = stage(
            lookup_join(entries, oversized, BUCKET_KEY, "left_semi")
        )
        entries = _with_finer_masks(
            entries_to_split, oversized.figures["masks"], max_distance
        )

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows * len(keys) / rows_per_task(spark)),
    )
    partitioned = reduce(DataFrame.unionByName, final_entries).withColumn(
        "part", F.pmod(F.xxhash64(*BUCKET_KEY), F.lit(n_partitions))
    )

    def find_edges(buckets: pa.Table) -> pa.Table:
        return _find_spanning_edges(buckets, max_distance)

    return (
        partitioned.drop("bits")
        .groupBy("part")
        .applyInArrow(find_edges, "node long, root long")
    )


def ring_segment_masks(available_bits: int, max_distance: int) -> list[list[int]]:
    """Split ``available_bits`` into segment masks and return every rotation of the resulting ring."""
    bits = [1 << bit for bit in range(64) if available_bits >> bit & 1]
    n_segments = _segment_count(max_distance)
    segments = [
        sum(bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments])
        for i in range(n_segments)
    ]
    return [segments[start:] + segments[:start] for start in range(n_segments)]


def chain_distance_limits(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance allowed for each chain length, starting at one segment."""
    n_segments = _segment_count(max_distance)
    return [length * max_distance // n_segments for length in range(1, n_segments + 1)]


def key_masks(available_bits: int, max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, mask)`` pairs that define the bucket keys.

    Two fingerprints within the chain limits from a given start are equal under at least one of its masks. A chain
    with a one-bit limit can differ in only one segment, so each mask excludes one of the segments that may differ.
    """
    limits = chain_distance_limits(max_distance)
    exact_length = limits.count(0)
    chain_length = limits.count(0) + limits.count(1)
    for start, ring in enumerate(ring_segment_masks(available_bits, max_distance)):
        for excluded in ring[exact_length:chain_length] or [0]:
            yield start, sum(ring[:chain_length]) - excluded


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (the key of its cluster's canonical row)."""
    fingerprints = stage(
        docs.select(
            row_key().alias("key"),
            fingerprint(sanitise_text(), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, bucket_limit)
    ).toDF("fingerprint", "root")
    members = lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    min_key = F.min(F.struct(F.isnull("key.id").alias("unnamed"), "key"))["key"]
    canonical_keys = (
        members.groupBy("root")
        .agg(min_key.alias("keeper"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(members, canonical_keys, ["root"], "left").select(
        "key", "fingerprint", F.coalesce("keeper", "key").alias("keeper")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _segment_count(max_distance: int) -> int:
    return 2 * max_distance + 2


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _with_finer_masks(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Expand each entry to one row per key of a ring over its unmasked bits. The ring size bounds the broadcast."""
    mask_pairs = {
        (mask, mask | _to_signed_int64(extra_bits))
        for mask in masks
        for _, extra_bits in key_masks(~mask & ALL_BITS, max_distance)
    }
    mask_lookup = entries.sparkSession.createDataFrame(
        np.array(sorted(mask_pairs), np.int64), ["mask", "finer"]
    )
    return entries.join(F.broadcast(mask_lookup), "mask").select(
        "fingerprint", "start", F.col("finer").alias("mask")
    )


def _find_spanning_edges(buckets: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints within each bucket and return a spanning forest rather than every matching pair."""
    starts, masks, fingerprints = (
        buckets[name].to_numpy() for name in ("start", "mask", "fingerprint")
    )
    keys = np.stack([fingerprints & masks, masks, starts])
    order = np.lexsort(keys)
    keys = keys[:, order]
    starts = starts[order]
    fingerprints = fingerprints[order]
    same_bucket_as_next = np.append((keys[:, 1:] == keys[:, :-1]).all(axis=0), False)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))

    max_length_by_limit = {
        limit: length
        for length, limit in enumerate(chain_distance_limits(max_distance), 1)
    }
    chains = [
        (
            np.array(
                [
                    sum(ring[:length])
                    for ring in ring_segment_masks(ALL_BITS, max_distance)
                ],
                np.uint64,
            ),
            limit,
        )
        for limit, length in max_length_by_limit.items()
    ]
    left_indices = np.arange(len(fingerprints))
    for offset in count(1):
        left_indices = left_indices[same_bucket_as_next[left_indices + offset - 1]]
        if not len(left_indices):
            break
        candidates = left_indices
        diff_bits = (
            fingerprints[left_indices] ^ fingerprints[left_indices + offset]
        ).view(np.uint64)
        for chain_masks, limit in chains:
            within_limit = (
                np.bitwise_count(diff_bits & chain_masks[starts[candidates]]) <= limit
            )
            candidates = candidates[within_limit]
            diff_bits = diff_bits[within_limit]
        roots = _union_sets(roots, node_ids[candidates], node_ids[candidates + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps every node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
