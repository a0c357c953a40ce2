"""Skew-resistant per-key ranking and running aggregates that avoid sending a whole key to one task."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.session import rows_per_task, get_partition_count

Order = Sequence[Column | str]

# Number of salt values in the first sampling pass, so that no single task reads from every partition.
SAMPLE_FAN_IN = 256
SAMPLES_PER_RANGE = 64


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark pushes a limit of up to 1,000 into each input partition before the shuffle. A higher limit
    sends all rows of a hot key to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    return top_per_key(df, keys, order_by, 1).drop("place")


def highest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the rows with the highest ``version_col`` per key, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(version_col)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def lot(row_id: Column | str, seed: int = 0) -> Column:
    """Hash an id to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(F.lit(seed), row_id) / 2.0**64 + 0.5


def sample_per_key(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per key uniformly without replacement, deterministically by ``id`` and seed."""
    order_by = [lot("id", seed), "id"]
    salted = df.withColumn("_share", F.spark_partition_id() % SAMPLE_FAN_IN)
    candidates = top_per_key(salted, [key, "_share"], order_by, size)
    return top_per_key(candidates, [key], order_by, size).drop("_share", "place")


def with_range_bucket(
    df: DataFrame, name: str, order_by: Sequence[str], row_count: int, num_buckets: int
) -> DataFrame:
    """Add a 0-based bucket index that splits the sort order into ``num_buckets`` ranges of roughly equal size.

    Unlike ``repartitionByRange``, this samples only the ordering columns and gives deterministic boundaries.
    """
    sort_key = F.struct(*order_by)
    boundaries = (
        df.filter(lot(sort_key) * row_count < SAMPLES_PER_RANGE * num_buckets)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("sample"))
        .selectExpr(
            f"transform(sequence(1L, {num_buckets}), n -> get(sample, int(n * size(sample) div {num_buckets})))"
        )
    )

    def bisect_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get("_fences", index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(num_buckets.bit_length()))])
    with_boundaries = df.withColumn("_fences", boundaries.scalar())
    return with_boundaries.withColumn(
        name, F.aggregate(strides, F.lit(0), bisect_step)
    ).drop("_fences")


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add per-key running sums of ``value``: ``before`` (exclusive), ``through`` (inclusive) and ``overall``."""
    return _running_aggregate(df, keys, order_by, value, F.sum, operator.add)


def running_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add per-key running minima of ``value``: ``before`` (exclusive), ``through`` (inclusive) and ``overall``."""
    return _running_aggregate(df, keys, order_by, value, F.min, F.least)


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add per-key running maxima of ``value``: ``before`` (exclusive), ``through`` (inclusive) and ``overall``."""
    return _running_aggregate(df, keys, order_by, value, F.max, F.greatest)


def as_of_join(
    queries: DataFrame, changes: DataFrame, keys: Sequence[str], query_id_col: str
) -> DataFrame:
    """Join each query row to the latest change for its key at or before the query's ``time``.

    The joined columns are null if there is no match. Changes must be unique by key and time.
    Hot keys are split across tasks.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, "time")]
    change_structs = changes.dropna(subset=list(keys)).select(
        *keys, "time", F.struct("time", *value_cols).alias("_change")
    )
    timeline = queries.unionByName(change_structs, allowMissingColumns=True).withColumn(
        "_line", F.struct(*keys)
    )
    latest = running_max(
        timeline, ["_line"], ["time", query_id_col], F.col("_change")
    ).filter(F.isnull("_change"))
    return latest.select(*queries.columns, *(f"through.{name}" for name in value_cols))


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in two phases: within each range bucket, then across each key's buckets."""

    def build_window_exprs(
        column: Column | str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        frame_ends = {"before": -1, "through": 0, "overall": Window.unboundedFollowing}
        return {
            name: aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }

    staged = stage_with_stats(df)
    if staged.count <= rows_per_task(df.sparkSession):
        return staged.rows.withColumns(build_window_exprs(value, keys, order_by))

    num_buckets = 4 * get_partition_count(df.sparkSession, staged.count)
    bucketed = with_range_bucket(
        staged.rows, "_range", [*keys, *order_by], staged.count, num_buckets
    )
    partials = stage(
        bucketed.withColumns(
            build_window_exprs(value, [*keys, "_range"], order_by)
        ).drop("overall")
    )
    cross_bucket = build_window_exprs("last", keys, ["_range"])
    prefixes = (
        partials.groupBy(*keys, "_range")
        .agg(F.max_by("through", F.struct(*order_by)).alias("last"))
        .select(
            *keys,
            "_range",
            cross_bucket["before"].alias("_carry"),
            cross_bucket["overall"].alias("overall"),
        )
    )
    combined = {
        name: F.coalesce(combine(F.col("_carry"), F.col(name)), "_carry", name)
        for name in ("before", "through")
    }
    return (
        lookup_join(partials, prefixes, [*keys, "_range"], spread_by=order_by)
        .withColumns(combined)
        .drop("_range", "_carry")
    )
