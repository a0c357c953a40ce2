"""Merkle manifest for a corpus: a root hash that commits to every row, plus a short inclusion proof per row.

Each language has a Merkle tree over its rows sorted by id, and a top-level tree combines them into the root.
Proofs are built with a butterfly exchange, which avoids a top-down pass:

1. Leaves are split into aligned *partitions*, and each partition hashes its own subtree.
2. In each round, partitions holding sibling nodes form groups of at most ``fanout``, one partition per node, and
   exchange node hashes. Each independently computes the parent hash and appends the siblings to its proof.
3. After the last round, every partition has the root and the complete proof from its subtree to the root.

Each round shuffles one row per partition, and no task holds more than one partition's leaves at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from vitrine.operators.joins import lookup_join, shuffle_lookup_join
from vitrine.operators.ranking import running_sum
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import STRING, struct_schema

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One entry per level, from leaf to root, holding the concatenated digests of the left and right siblings.
PROOF_TYPE = ArrayType(struct_schema(left=STRING, right=STRING))
LANES_AT_ONCE = 1 << 16
HEADER_SCHEMA = "root string, fields array<string>, fanout int, partition_levels int"


@dataclass(frozen=True)
class Manifest:
    """Compact Merkle tree that can generate any row's proof. Save with ``write`` and load with ``read_manifest``.

    Attributes:
        leaves: Each row's ``doc_id`` and ``leaf``, with its ``position`` among the ``size`` leaves of its ``tree``.
        partitions: Each partition's ``subroot``, ``root`` and the ``proof`` from its subtree to the root.
    """

    leaves: DataFrame
    partitions: DataFrame
    fields: Sequence[str] = FIELDS
    fanout: int = 8
    partition_levels: int = 4

    def root(self) -> str | None:
        """Return the root hash of the corpus, or None if it is empty."""
        return next((row.root for row in self.partitions.take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, tree ``subroot``, ``root`` and inclusion ``proof``."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` plus the ``folded_root`` recomputed from ``docs`` and whether it equals the root.

        Documents are matched with a null-safe join on id. If several share an id, an unchanged document is
        preferred, then the one with the smallest leaf hash. If none matches, ``folded_root`` is null and
        ``verified`` is false. Documents whose ids are not in the manifest are reported only by ``changes``.
        """
        join_key = F.struct(F.col("doc_id").cast("long").alias("id")).alias("key")
        actual_df = stage(
            docs.select(join_key, leaf_digest(self.fields).alias("leaf")).distinct()
        )
        exact_match_df = actual_df.withColumn("same", F.col("leaf"))
        fallback_df = actual_df.groupBy("key").agg(F.min("leaf").alias("any"))
        joined_df = shuffle_lookup_join(
            self.leaves.select("*", join_key), exact_match_df, ["key", "leaf"], "left"
        )
        joined_df = shuffle_lookup_join(joined_df, fallback_df, ["key"], "left")
        proofs_df = self._with_proofs(
            joined_df.select(
                *self.leaves.columns, F.coalesce("same", "any").alias("shown")
            )
        )
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof("shown", "proof")
        ).drop("shown")
        return recomputed_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def changes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` that differs from the manifest, with its ``change``: added, removed or changed.

        ``missing`` counts leaves with no matching row and ``unexpected`` counts rows with no matching leaf, so
        dropped or extra duplicates are also detected. Null ids are grouped together. Other columns are ignored, and
        empty input marks every id as removed. Leaves are assumed valid; ``verify`` checks them against the root.
        """
        expected_df = self.leaves.selectExpr(
            "doc_id", "leaf", "1 AS listed", "0 AS shown"
        )
        actual_df = docs.select(
            F.col("doc_id").cast("long"), leaf_digest(self.fields), F.lit(0), F.lit(1)
        )
        counts = (F.sum(name).alias(name) for name in ("listed", "shown"))
        change_type = (
            F.when(F.sum("listed") == 0, "added")
            .when(F.sum("shown") == 0, "removed")
            .otherwise("changed")
        )
        missing = F.expr("sum(greatest(listed - shown, 0)) AS missing")
        unexpected = F.expr("sum(greatest(shown - listed, 0)) AS unexpected")
        by_id = (
            expected_df.union(actual_df)
            .groupBy("doc_id", "leaf")
            .agg(*counts)
            .groupBy("doc_id")
        )
        return by_id.agg(change_type.alias("change"), missing, unexpected).where(
            "missing + unexpected > 0"
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.partitions.drop("root").write.parquet(f"{path}/partitions")
        header = self.root(), list(self.fields), self.fanout, self.partition_levels
        self.leaves.sparkSession.createDataFrame([header], HEADER_SCHEMA).repartition(
            1
        ).write.json(f"{path}/header")

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        fanout = self.fanout
        height = self.partition_levels
        passthrough_schema = leaves.drop("tree", "partition", "position", "size").schema

        def build_partition_proofs(rows: pa.Table, partition: pa.Table) -> pa.Table:
            rows, (partition_row,) = rows.sort_by("position"), partition.to_pylist()
            roots = [
                pa.repeat(partition_row[name], len(rows))
                for name in ("subroot", "root")
            ]
            proofs = _build_proofs(
                _build_subtree(rows, fanout, height), partition_row["proof"], fanout
            )
            return pa.table(
                [*rows.select(passthrough_schema.names).columns, *roots, proofs],
                schema.names,
            )

        schema = StructType(
            [
                *passthrough_schema,
                *struct_schema(subroot=STRING, root=STRING, proof=PROOF_TYPE),
            ]
        )
        by_partition = [
            df.groupBy("tree", "partition") for df in (leaves, self.partitions)
        ]
        return (
            by_partition[0]
            .cogroup(by_partition[1])
            .applyInArrow(build_partition_proofs, schema)
        )


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    fanout: int = 8,
    partition_levels: int = 4,
) -> Manifest:
    """Hash each row's ``fields`` into one Merkle tree per ``group_col`` value, then combine the trees.

    At each level, every ``fanout`` consecutive nodes are hashed into a parent, as is any shorter final chunk, until
    one node remains. Trees are sorted by the bytes of their group value, nulls first. A partition holds up to
    ``fanout ** partition_levels`` leaves; ``partition_levels`` affects the query plan but not the digests.

    Texts of any length are hashed in full, and null is distinct from empty. Null ids sort first, ties on id are
    broken by leaf hash, and each duplicate row gets its own leaf. Other columns are ignored, and empty input
    produces no leaves and no root.
    """
    if fanout < 2 or partition_levels < 0:
        raise ValueError(
            "a tree needs a fanout of at least 2, and a partition at least one leaf"
        )

    def hash_partition(rows: pa.Table) -> pa.Table:
        (root,) = _build_subtree(rows.sort_by("position"), fanout, partition_levels)[-1]
        return rows.select(["tree", "partition", "size"])[:1].append_column(
            "root", [[root]]
        )

    tree_key = (
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
        .cast("binary")
        .alias("tree")
    )
    hashed_df = docs.select(
        tree_key, F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf")
    )
    indexed_df = hashed_df.withColumn("row", F.monotonically_increasing_id())
    ranked_df = running_sum(indexed_df, ["tree"], ["doc_id", "leaf", "row"], F.lit(1))
    positions_df = ranked_df.selectExpr(
        *hashed_df.columns, "through - 1 AS position", "overall AS size"
    )
    leaves = stage(
        positions_df.withColumn(
            "partition", F.expr(f"position div {fanout**partition_levels}")
        )
    )
    schema = "tree binary, partition long, size long, root string"
    partitions = (
        leaves.drop("doc_id")
        .groupBy("tree", "partition")
        .applyInArrow(hash_partition, schema)
    )
    with_counts_df = partitions.withColumn(
        "partitions", F.expr(f"(size - 1) div {fanout**partition_levels} + 1")
    )
    return Manifest(
        leaves,
        _exchange_partition_roots(with_counts_df.drop("size"), fanout),
        tuple(fields),
        fanout,
        partition_levels,
    )


def read_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load a manifest, raising ``ValueError`` if ``trusted_root`` is given and does not match its root.

    All proofs are checked against this single root, so forged leaves or proofs cannot make a row pass verification.
    """
    header = (
        spark.read.schema(HEADER_SCHEMA).json(f"{path}/header", mode="FAILFAST").first()
    )
    if header is None:
        raise ValueError(f"the manifest at {path} was not written to its end")
    if trusted_root is not None and header.root != trusted_root:
        raise ValueError(
            f"the manifest at {path} has the root {header.root}, not {trusted_root}"
        )
    leaves, partitions = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "partitions")
    )
    with_root_df = partitions.withColumn("root", F.lit(header.root).cast("string"))
    return Manifest(
        leaves,
        with_root_df,
        tuple(header.fields),
        header.fanout,
        header.partition_levels,
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its inclusion proof. No other manifest data is needed to check a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _exchange_partition_roots(partitions: DataFrame, fanout: int) -> DataFrame:
    """Run the butterfly exchange within each tree, then across all trees in a single ``scope``.

    Each partition holds the hash (``root``) of one ``node`` out of the ``nodes`` at its level. Its ``lane`` is its
    index among the ``lanes`` partitions that hold the same node.
    """
    initial = partitions.selectExpr(
        "*", "tree AS scope", "partition AS node", "partitions AS nodes", "0L AS lane"
    )
    initial = stage_with_stats(
        initial.withColumns(
            {"lanes": F.lit(1).cast("long"), "proof": F.array().cast(PROOF_TYPE)}
        ),
        widest=F.max("nodes"),
        trees=F.count_if(F.col("node") == 0),
    )
    ranks_df = running_sum(
        initial.rows.where("node = 0").selectExpr("tree", "X'' AS scope"),
        ["scope"],
        ["tree"],
        F.lit(1),
    )
    ranks_df = ranks_df.selectExpr(
        "tree", "scope", "through - 1 AS node", "overall AS nodes"
    )
    subroots_df = _run_exchange_rounds(
        initial.rows, initial.figures["widest"] or 0, fanout
    ).withColumn("subroot", F.col("root"))
    roots_df = _run_exchange_rounds(
        lookup_join(subroots_df.drop("scope", "node", "nodes"), ranks_df, ["tree"]),
        initial.figures["trees"],
        fanout,
    )
    return roots_df.select("tree", "partition", "subroot", "root", "proof")


def _run_exchange_rounds(
    partitions: DataFrame, max_nodes: int, fanout: int
) -> DataFrame:
    while max_nodes > 1:
        partitions = stage(_exchange_sibling_nodes(partitions, fanout))
        max_nodes = -(-max_nodes // fanout)
    return partitions


def _exchange_sibling_nodes(partitions: DataFrame, fanout: int) -> DataFrame:
    """Run one round: exchange hashes between partitions with the same parent and lane, then advance to the parent."""

    def sum_lanes(nodes_col: str) -> Column:
        return F.expr(
            f"aggregate({nodes_col}, 0L, (total, other) -> total + other.lanes)"
        )

    active_df = partitions.where("nodes > 1").withColumn(
        "parent", F.expr(f"node div {fanout}")
    )
    siblings = F.collect_list(F.struct("node", "root", "lanes")).over(
        Window.partitionBy("scope", "parent", "lane")
    )
    with_siblings_df = (
        active_df.unionByName(_fill_missing_lanes(active_df), allowMissingColumns=True)
        .withColumn("heard", F.sort_array(siblings))
        .selectExpr(
            "*",
            "filter(heard, h -> h.node < node) AS left",
            "filter(heard, h -> h.node > node) AS right",
        )
    )
    proof_step = F.struct(
        *(F.array_join(f"{side}.root", "").alias(side) for side in ("left", "right"))
    )
    parent_columns = {
        "root": F.sha2(F.array_join("heard.root", ""), 256),
        "proof": F.array_append("proof", proof_step),
        "node": F.col("parent"),
        "nodes": F.expr(f"(nodes - 1) div {fanout} + 1"),
        "lane": F.col("lane") + sum_lanes("left"),
        "lanes": sum_lanes("heard"),
    }
    parents_df = (
        with_siblings_df.where("partition IS NOT NULL")
        .withColumns(parent_columns)
        .select(partitions.columns)
    )
    return parents_df.union(partitions.where("nodes = 1"))


def _fill_missing_lanes(active_df: DataFrame) -> DataFrame:
    """Replicate a node's lane 0 row into its missing lanes when it has fewer partitions than a sibling."""
    max_lanes = F.max("lanes").over(Window.partitionBy("scope", "parent"))
    first_lane_df = active_df.where("lane = 0").select(
        "scope", "parent", "node", "root", "lanes", max_lanes.alias("widest")
    )
    return (
        first_lane_df.where("lanes < widest")
        .withColumn(
            "lane", F.expr(f"explode(sequence(lanes, widest - 1, {LANES_AT_ONCE}))")
        )
        .withColumn(
            "lane",
            F.expr(
                f"explode(sequence(lane, least(lane + {LANES_AT_ONCE}, widest) - 1))"
            ),
        )
        .drop("widest")
    )


def _build_subtree(rows: pa.Table, fanout: int, height: int) -> list[list[str]]:
    """Build a partition's levels bottom-up from sorted leaves, stopping early if the whole tree is shorter."""
    levels = [rows["leaf"].to_pylist()]
    tree_size = rows["size"][0].as_py()
    while len(levels) <= height and fanout ** (len(levels) - 1) < tree_size:
        chunks = (
            "".join(levels[-1][i : i + fanout])
            for i in range(0, len(levels[-1]), fanout)
        )
        levels.append([sha256(chunk.encode()).hexdigest() for chunk in chunks])
    return levels


def _build_proofs(
    levels: list[list[str]], partition_proof: list[dict], fanout: int
) -> pa.Array:
    """Build each leaf's inclusion proof from its path within the partition, followed by ``partition_proof``."""
    steps = []
    step_indices = []
    leaf_indices = np.arange(len(levels[0]))
    for height, nodes in enumerate(levels[:-1]):
        step_indices.append(len(steps) + leaf_indices // fanout**height)
        for i in range(len(nodes)):
            first_sibling = i - i % fanout
            steps.append(
                {
                    "left": "".join(nodes[first_sibling:i]),
                    "right": "".join(nodes[i + 1 : first_sibling + fanout]),
                }
            )
    step_indices += [
        np.full(len(leaf_indices), len(steps) + i) for i in range(len(partition_proof))
    ]
    flat_steps = pa.array(
        steps + partition_proof, to_arrow_type(PROOF_TYPE.elementType)
    ).take(np.array(step_indices, int).T.ravel())
    return pa.ListArray.from_arrays(
        np.arange(len(leaf_indices) + 1) * len(step_indices), flat_steps
    )
