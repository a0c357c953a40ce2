"""Connected components by iterative graph contraction, without collecting a component into a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import StagedTable, stage_with_stats
from vitrine.session import get_partition_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node id in its component.

    Input edges connect the numeric ids ``node`` and ``root``. Component roots have no output row of their own.
    Each iteration links every node to its smallest neighbour and contracts the resulting trees to their roots.
    This at least halves the node count every two iterations.
    """
    roots = edges_df.select("node", "root").limit(0)
    edges = _canonicalise_edges(edges_df)
    while edges.count:
        trees = _compress_paths(
            _stage_pairs(edges.rows.groupBy("node").agg(F.min("root").alias("root")))
        )
        edges = _canonicalise_edges(
            _replace_with_parent(
                _replace_with_parent(edges.rows, "node", trees), "root", trees
            )
        )
        roots = _stage_pairs(
            _replace_with_parent(roots, "root", trees)
            .drop("moved")
            .unionByName(trees.rows)
        ).rows
    return roots


def _stage_pairs(df: DataFrame, **metrics: Column) -> StagedTable:
    """Stage the node pairs and coalesce them to a partition count based on their row count."""
    staged = stage_with_stats(df, **metrics)
    pairs = staged.rows.select("node", "root").coalesce(
        get_partition_count(df.sparkSession, staged.count)
    )
    return StagedTable(pairs, staged.count, staged.size_bytes, staged.figures)


def _canonicalise_edges(edges_df: DataFrame) -> StagedTable:
    """Orient each edge from the larger id to the smaller, drop self-loops and deduplicate."""
    oriented = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return _stage_pairs(oriented.filter(F.col("node") != F.col("root")).distinct())


def _compress_paths(trees: StagedTable) -> StagedTable:
    """Repeatedly point each node at its grandparent (pointer jumping) until every node points at its root."""
    while True:
        trees = _stage_pairs(
            _replace_with_parent(trees.rows, "root", trees), moved=F.count("moved")
        )
        if not trees.figures["moved"]:
            return trees


def _replace_with_parent(
    pairs: DataFrame, endpoint: str, trees: StagedTable
) -> DataFrame:
    """Replace each node in the ``endpoint`` column with its parent. ``moved`` is null for nodes with no parent."""
    parents = StagedTable(
        trees.rows.toDF(endpoint, "moved"), trees.count, trees.size_bytes
    )
    return lookup_join(
        pairs.select("node", "root"), parents, [endpoint], "left"
    ).withColumn(endpoint, F.coalesce("moved", endpoint))
