import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.components import connected_components
from vitrine.llm.corpus import read
from vitrine.llm.queries import simhash_components
from vitrine.llm.simhash import (
    ALL_BITS,
    chain_distance_limits,
    drop_near_duplicates,
    key_masks,
    cluster_near_duplicates,
    find_near_duplicate_edges,
    ring_segment_masks,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(hashes, max_distance=3):
    return [
        pair
        for pair in combinations(hashes, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_duplicate_classes(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    roots = reference_components(distinct, find_near_duplicate_pairs(distinct))
    root_id_pairs = [
        (roots[value], doc_id) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_duplicate_classes(rows)
    ]
    assert unordered(simhash_components(spark, sample_dir)) == unordered(expected)


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    original = prose(1, 1500)
    rows = [
        *make_edge_case_documents(),
        (1, original.upper()),
        *((10 + n, f"{original} {prose(n, n)}") for n in range(30)),
    ]
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    unsigned = (
        (doc_id, value & ALL_BITS, component) for doc_id, value, component in actual
    )
    assert unordered(unsigned) == unordered(reference_duplicate_classes(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 10}) > 1


@pytest.mark.parametrize("distance", range(8))
def test_every_near_duplicate_pair_shares_a_key_within_chain_distance_limits(distance):
    rng = random.Random(distance)
    keys = list(key_masks(ALL_BITS, distance))
    rings = ring_segment_masks(ALL_BITS, distance)
    limits = chain_distance_limits(distance)
    for _ in range(2000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (diff_mask & sum(rings[start][:n])).bit_count() <= limit
                for n, limit in enumerate(limits, 1)
            )
            for start, mask in keys
            if not diff_mask & mask
        )


@pytest.mark.parametrize("bucket_limit", [1024, 6])
def test_skewed_buckets_preserve_connectivity(spark, bucket_limit):
    rng = random.Random(0)
    bit_flips = [
        rng.sample(range(rng.choice([12, 64])), rng.randint(0, 5)) for _ in range(400)
    ]
    centres = [rng.getrandbits(64) for _ in range(2)]
    hashes = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    hashes = np.array(list(hashes), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in hashes * 2], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, bucket_limit=bucket_limit
    ).collect()
    assert reference_components(hashes, edges) == reference_components(
        hashes, find_near_duplicate_pairs(hashes)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (2000, 2000),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert unordered(result_df) == unordered(
        item for item in expected.items() if item[0] != item[1]
    )


def test_deduplication_keeps_one_row_per_cluster(spark, either_limits):
    rows = [
        (5, prose(1, 50)),
        (3, prose(1, 50)),
        (3, prose(1, 50)),
        (None, prose(1, 50)),
        (8, ""),
        (7, None),
    ]
    rows += [
        (3, prose(2, 50)),
        (5, prose(3, 50)),
        (None, prose(4, 50)),
        (None, prose(4, 50)),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, prose(1, 50)),
        (7, None),
        (3, prose(2, 50)),
        (5, prose(3, 50)),
        (None, prose(4, 50)),
    ]
    assert unordered(deduplicated_df.select("doc_id", "text")) == unordered(expected)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
