"""Materialise DataFrames in the shared checkpoint directory and collect size statistics in the same pass."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from vitrine.session import broadcast_bytes, ensure_checkpoint_dir

# Fixed size of each field in a Spark row, excluding any variable-length data.
FIELD_BYTES = "8L"


@dataclass(frozen=True)
class StagedTable:
    """A checkpointed DataFrame with its exact row count, in-memory size and any additional requested metrics."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: dict = field(default_factory=dict)

    @property
    def broadcastable(self) -> bool:
        return self.size_bytes <= broadcast_bytes(self.rows.sparkSession)


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_with_stats(df: DataFrame, **metrics: Column) -> StagedTable:
    """Checkpoint a DataFrame, computing its row count, size in bytes and the given metrics in the same pass.

    Spark's own estimate comes from compressed file sizes, which understate descriptors about tenfold.
    """
    row_bytes = " + ".join(
        _size_expr(f"`{column.name}`", column.dataType) for column in df.schema
    )
    observation = Observation()
    staged = stage(
        df.observe(
            observation,
            F.expr("count(1) AS _count"),
            F.expr(f"sum({row_bytes}) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    stats = observation.get
    return StagedTable(
        staged,
        stats["_count"],
        stats["_bytes"] or 0,
        {name: stats[name] for name in metrics},
    )


def with_column_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like ``withColumn``, but prevent downstream filters from re-evaluating an expensive expression.

    The optimiser inlines a column's expression into each filter that uses it, unless a generator blocks the pushdown.
    """
    return df.withColumn(name, column).withColumn(name, F.explode(F.array(name)))


def _size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the size of a value in a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{FIELD_BYTES} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                FIELD_BYTES,
                *(
                    _size_expr(f"{value}.`{child.name}`", child.dataType)
                    for child in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_expr("item", data_type.elementType)
        if element_size == FIELD_BYTES:
            return f"{FIELD_BYTES} * (1 + coalesce(array_size({value}), 0))"
        return f"{FIELD_BYTES} + coalesce(aggregate({value}, 0L, (total, item) -> total + {element_size}), 0)"
    return FIELD_BYTES
