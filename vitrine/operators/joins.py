"""Equi-joins that handle skewed join keys.

A side is broadcast only after its size has been measured. Above the broadcast threshold, both sides
are shuffled and hot keys are salted to spread their rows across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.staging import StagedTable, stage_with_stats
from vitrine.session import rows_per_task, shuffle_partitions

SALT_COLUMN = "_shard"

# Cap the number of salted keys to keep their broadcast list to a few megabytes. Any key beyond
# the cap is still joined in full, and accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
SHARDS_PER_TASK = 12

# Key frequencies in a stream cannot be counted up front, so every key gets this many shards.
STREAM_SHARDS = 32


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | StagedTable,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` with few rows per key (inner, left, semi or anti).

    ``spread_by`` lists the fact columns to salt by (default: all). They should vary within a key, as an id does.
    """
    if isinstance(dimension, DataFrame):
        dimension = stage_with_stats(dimension)
    if dimension.broadcastable:
        return facts.join(F.broadcast(dimension.rows), list(keys), how)
    return shuffle_lookup_join(facts, dimension.rows, keys, how, spread_by)


def shuffle_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join like ``lookup_join`` but skip the broadcast size check, for a dimension known to grow with the facts."""
    salted_facts, replicated_dimension = salt_hot_keys(
        facts, dimension, keys, spread_by
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def semi_join(
    table: DataFrame, filter_table: DataFrame | StagedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose keys appear in ``filter_table``.

    If the key set is small enough to broadcast, ``table`` is filtered without a shuffle.
    """
    if isinstance(filter_table, StagedTable) and filter_table.broadcastable:
        return table.join(
            F.broadcast(filter_table.rows.select(*keys)), list(keys), "left_semi"
        )
    filter_df = (
        filter_table.rows if isinstance(filter_table, StagedTable) else filter_table
    )
    return lookup_join(table, filter_df.select(*keys).distinct(), keys, "left_semi")


def selective_left_join(
    left_df: DataFrame,
    table: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left join to a large ``table`` with one row per ``key``, first filtering it to the keys in ``left_df``.

    ``transform`` is applied once to each matched row, regardless of how many left rows reference it.
    """
    staged_left = stage_with_stats(left_df)
    return lookup_join(
        staged_left.rows, transform(semi_join(table, staged_left, [key])), [key], "left"
    )


def salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column that shards the fact rows of hot keys, and replicate dimension rows to each shard."""
    if facts.isStreaming:
        facts, dimension = (
            side.withColumn(SALT_COLUMN, F.lit(STREAM_SHARDS))
            for side in (facts, dimension)
        )
    else:
        hot_keys = _find_hot_keys(facts, keys)
        facts, dimension = (
            _with_shard_count(side, keys, hot_keys) for side in (facts, dimension)
        )
    replicated_dimension = dimension.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COLUMN) - 1))
    )
    return _assign_shard(facts, spread_by), replicated_dimension


def repartition_with_salt(
    df: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across several partitions and keeping each other key in one."""
    salted_df = _assign_shard(
        _with_shard_count(df, keys, _find_hot_keys(df, keys)), spread_by
    )
    return salted_df.repartition(num_partitions, *keys, SALT_COLUMN).drop(SALT_COLUMN)


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> StagedTable:
    """Return the hash and required shard count of each key with too many rows for one task."""
    spark = facts.sparkSession
    max_rows = rows_per_task(spark)
    num_tasks = F.least(
        F.ceil(F.col("count") / max_rows), F.lit(shuffle_partitions(spark))
    )
    num_shards = (SHARDS_PER_TASK * num_tasks).cast("int")
    counts = (
        facts.groupBy(F.xxhash64(*keys).alias("_key"))
        .count()
        .filter(F.col("count") > max_rows)
    )
    return stage_with_stats(
        counts.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_key", num_shards.alias(SALT_COLUMN))
    )


def _with_shard_count(
    df: DataFrame, keys: Sequence[str], hot_keys: StagedTable
) -> DataFrame:
    if not hot_keys.count:
        return df.withColumn(SALT_COLUMN, F.lit(1))
    joined_df = df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys.rows), "_key", "left"
    )
    return joined_df.drop("_key").fillna({SALT_COLUMN: 1})


def _assign_shard(df: DataFrame, spread_by: Sequence[str] | None) -> DataFrame:
    """Salt by hashing the row and its partition id, which spreads even exact duplicates and is stable across task retries."""
    row_hash = F.xxhash64(F.spark_partition_id(), *(spread_by or df.columns))
    return df.withColumn(SALT_COLUMN, F.pmod(row_hash, SALT_COLUMN).cast("int"))
