from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_documents,
    prose,
    unordered,
    with_conflicting_columns,
)
from vitrine.llm import manifest as merkle
from vitrine.llm.corpus import read
from vitrine.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    read_manifest,
)
from vitrine.llm.queries import manifest_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and the inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    root, parent_proofs = build_reference_tree(
        [digest(*group) for group in groups], fanout
    )
    positions = (
        (group, i, proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, i, proof in positions
    ]


def brute_force_proofs(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    """Compute the expected (doc_id, leaf, subroot, root, proof) for each row in plain Python."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], reference_leaf_digest(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        build_reference_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(group, proofs)
    ]


def collect_proofs(proofs_df) -> list[tuple]:
    return unordered(
        (*row[:4], list(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def corpus(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def make_documents(counts_by_lang: dict) -> list[tuple]:
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (7919 * i % 1009, "web", lang, i, prose(i, 3)) for i, lang in enumerate(langs)
    ]


def test_sample_proofs_match_brute_force(spark, sample_dir):
    rows = list(
        map(tuple, read(spark, sample_dir, "documents").select(*FIELDS).collect())
    )
    assert collect_proofs(manifest_proofs(spark, sample_dir)) == unordered(
        brute_force_proofs(rows)
    )


@pytest.mark.parametrize("fanout, partition_levels", [(8, 1), (3, 0), (2, 2)])
def test_unbalanced_trees_match_brute_force_for_any_partitioning(
    spark, tight_limits, monkeypatch, fanout, partition_levels
):
    monkeypatch.setattr(merkle, "LANES_AT_ONCE", 3)
    counts_by_lang = {
        None: 9,
        "": 1,
        "Z": 64,
        "en": 521,
        "de": 65,
        "é": 8,
        "￿": 2,
        "😀": 27,
        "fr": 1,
        "es": 73,
    }
    rows = make_documents(counts_by_lang)
    manifest = build_manifest(
        corpus(spark, rows), fanout=fanout, partition_levels=partition_levels
    )
    assert collect_proofs(manifest.proofs()) == unordered(
        brute_force_proofs(rows, fanout)
    )
    assert (
        manifest.proofs()
        .filter(compute_root_from_proof("leaf", "proof") != manifest.root())
        .isEmpty()
    )


def test_each_edge_case_row_has_verifiable_leaf(spark):
    rows = [
        (doc_id, None, None if text is None else "en", None, text)
        for doc_id, text in make_edge_case_documents()
    ]
    manifest = build_manifest(corpus(spark, rows), partition_levels=1)
    assert collect_proofs(manifest.proofs()) == unordered(brute_force_proofs(rows))
    assert unordered(manifest.verify(corpus(spark, rows)).select("verified")) == [
        (True,)
    ] * len(rows)


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (row,) = make_documents({"en": 1})
    assert collect_proofs(build_manifest(corpus(spark, [row])).proofs()) == [
        (row[0], *[reference_leaf_digest(row)] * 3, [])
    ]
    empty_manifest = build_manifest(corpus(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(corpus(spark, [row])).isEmpty()
    )


def test_stored_manifest_detects_modified_and_missing_rows(spark, out):
    rows = make_documents({"en": 70, "de": 5})
    original = build_manifest(corpus(spark, rows), partition_levels=1)
    original.leaves.write.parquet(f"{out}/leaves")
    original.partitions.write.parquet(f"{out}/partitions")
    manifest = Manifest(
        *(spark.read.parquet(f"{out}/{name}") for name in ("leaves", "partitions")),
        partition_levels=1,
    )

    # Simulate tampering: replace a text, shift a character across a field boundary, null a text, and drop a row.
    tampered_rows = [
        (*rows[0][:4], "other"),
        (rows[1][0], "we", "ben", *rows[1][3:]),
        (*rows[2][:4], None),
    ]
    failed_df = manifest.verify(corpus(spark, tampered_rows + rows[4:])).filter(
        "NOT verified"
    )
    expected = [(row[0], row is rows[3]) for row in rows[:4]]
    assert unordered(failed_df.select("doc_id", F.isnull("folded_root"))) == unordered(
        expected
    )


def test_manifest_round_trip_preserves_settings(spark, out):
    rows = make_documents({"en": 30, None: 4})
    manifest = build_manifest(corpus(spark, rows), fanout=3, partition_levels=1)
    manifest.write(out)
    assert collect_proofs(
        read_manifest(spark, out, manifest.root()).proofs()
    ) == unordered(brute_force_proofs(rows, 3))
    with pytest.raises(ValueError, match="has the root"):
        read_manifest(spark, out, digest("another corpus"))
    with pytest.raises(AnalysisException, match="already exists"):
        manifest.write(out)
    build_manifest(corpus(spark, [])).write(f"{out}-empty")
    empty_manifest = read_manifest(spark, f"{out}-empty")
    assert empty_manifest.root() is None and unordered(
        empty_manifest.changes(corpus(spark, rows[:1]))
    ) == [(rows[0][0], "added", 0, 1)]


def test_forged_subtree_in_stored_manifest_fails_verification(spark, out, monkeypatch):
    rows = make_documents({"de": 3, "en": 3})
    # Simulate a forgery: modify one language's texts and replace its leaves, proof and root to match.
    forged_rows = [(*row[:4], "other") if row[2] == "en" else row for row in rows]
    original, forged = (
        build_manifest(corpus(spark, corpus_rows))
        for corpus_rows in (rows, forged_rows)
    )
    root = original.root()
    is_forged = F.col("tree") == b"=en"
    tampered_tables = {
        name: getattr(original, name)
        .filter(~is_forged)
        .union(getattr(forged, name).filter(is_forged))
        for name in ("leaves", "partitions")
    }
    monkeypatch.setattr(Manifest, "root", lambda _: root)
    replace(original, **tampered_tables).write(out)
    verification_df = read_manifest(spark, out, root).verify(corpus(spark, forged_rows))
    assert unordered(verification_df.select("doc_id", "verified")) == unordered(
        (row[0], row[2] == "de") for row in rows
    )


def test_changes_reports_added_removed_modified_and_duplicated_rows(spark):
    edge_case_rows = [
        (doc_id, None, "en", None, text) for doc_id, text in make_edge_case_documents()
    ]
    first, second, third, fourth = (
        (doc_id, "web", "de", 1, "x") for doc_id in range(1, 5)
    )
    manifest = build_manifest(corpus(spark, [*edge_case_rows, first, second, third]))
    assert manifest.changes(
        corpus(spark, [third, second, first, *edge_case_rows])
    ).isEmpty()
    updated_rows = [
        *dict.fromkeys(edge_case_rows),
        (2, "web", "fr", 1, "x"),
        third,
        third,
        fourth,
        (None, None, None, None, None),
    ]
    expected = [
        (1, "removed", 1, 0),
        (2, "changed", 1, 1),
        (3, "changed", 0, 1),
        (4, "added", 0, 1),
    ]
    expected += [(907, "changed", 1, 0), (None, "changed", 0, 1)]
    assert unordered(manifest.changes(corpus(spark, updated_rows))) == unordered(
        expected
    )
    assert {row.change for row in manifest.changes(corpus(spark, [])).collect()} == {
        "removed"
    }
