"""Element-wise vector sums per key, with map-side partial aggregation before the shuffle."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from vitrine.kernels.batches import (
    find_group_starts,
    to_list_array,
    to_matrix,
    drop_null_vectors,
)
from vitrine.schemas import VECTOR

# Partial sums a task buffers before flushing, so that it can merge later rows with the same keys.
MAX_BUFFERED_SUMS = 20_000


def sum_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum ``vector`` and every other column, such as a count.

    All vectors must have the same length; rows with a null vector are skipped. The result has the input's
    columns, with ``vector`` as an array, so results can be stored and summed again.
    """
    schema = StructType(
        [
            StructField("vector", VECTOR) if field.name == "vector" else field
            for field in df.schema
        ]
    )
    return (
        df.mapInArrow(partial(_sum_partition, keys=keys), schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(partial(_sum_sorted, keys=keys), schema)
    )


def _sum_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in drop_null_vectors(batches):
        buffer.append(_sum_batch(batch, keys))
        if sum(map(len, buffer)) > MAX_BUFFERED_SUMS:
            yield _sum_batch(pa.concat_batches(buffer), keys)
            buffer = []
    if buffer:
        yield _sum_batch(pa.concat_batches(buffer), keys)


def _sum_sorted(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum a sorted partition by key. Each batch's last key is buffered, as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in drop_null_vectors(batches):
        sums = _sum_batch(pa.concat_batches([*pending, _sum_batch(batch, keys)]), keys)
        yield sums[:-1]
        pending = [sums[-1:]]
    yield from pending


def _sum_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    batch = batch.sort_by([(key, "ascending") for key in keys])
    group_starts = find_group_starts(batch, keys)
    sums = {}
    for name in batch.schema.names:
        if name in keys:
            sums[name] = batch[name].take(group_starts)
        elif name == "vector":
            totals = np.add.reduceat(to_matrix(batch[name]), group_starts)
            sums[name] = to_list_array(
                totals.ravel(), np.arange(len(totals) + 1) * totals.shape[1]
            )
        else:
            sums[name] = pa.array(
                np.add.reduceat(batch[name].to_numpy(), group_starts), batch[name].type
            )
    return pa.record_batch(sums)
