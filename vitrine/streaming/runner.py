"""Helpers for running streaming queries and deduplicating streams."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.staging import stage
from vitrine.schemas import struct_schema
from vitrine.session import ensure_checkpoint_dir
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, stream_table

# Receives a micro-batch and its batch ID. The same micro-batch may be replayed after a restart.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        follow: Trigger interval, such as "30 seconds". If set, the query runs until stopped. Otherwise it
            terminates after processing the input available at startup.
    """

    files_per_batch: int | None = None
    follow: str | None = None

    def read(self, spark: SparkSession, source: Source, table_name: str) -> DataFrame:
        return stream_table(spark, source, table_name, self.files_per_batch)


def run_stream(
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    store: Store,
    trigger_config: Pace,
) -> None:
    run_streams({name: (stream, handler)}, store, trigger_config)


def run_streams(
    streams: Mapping[str, tuple[DataFrame, BatchHandler]],
    store: Store,
    trigger_config: Pace,
    output_mode: str = "append",
    each_interval: Callable[[], None] | None = None,
) -> None:
    """Run streaming queries concurrently, each checkpointed under its name. If one fails, all are stopped.

    With a processing-time trigger, ``each_interval`` is called once per interval, whether or not input arrives.
    """
    ensure_checkpoint_dir(store.spark)
    trigger = (
        {"processingTime": trigger_config.follow}
        if trigger_config.follow
        else {"availableNow": True}
    )
    interval = (
        _interval_to_seconds(store.spark, trigger_config.follow)
        if trigger_config.follow and each_interval
        else None
    )
    active_queries, last_callback_time = [], time.monotonic()
    try:
        for name, (stream, handler) in streams.items():
            writer = (
                stream.writeStream.outputMode(output_mode)
                .trigger(**trigger)
                .foreachBatch(handler)
            )
            active_queries.append(
                writer.option(
                    "checkpointLocation", store.path(f"streams/{name}")
                ).start()
            )
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            if (
                interval is not None
                and time.monotonic() - last_callback_time >= interval
            ):
                each_interval()
                last_callback_time = time.monotonic()
    finally:
        for query in active_queries:
            query.stop()


def run_streaming_aggregation(
    name: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    store: Store,
    trigger_config: Pace,
) -> DataFrame:
    """Run a streaming aggregation, upsert its changed rows into the table ``name``, and return that table."""
    table = store.stream_table(
        name,
        struct_schema(**{field.name: field.dataType for field in aggregate.schema}),
        keys,
    )

    def upsert_batch(changed_rows: DataFrame, batch_id: int) -> None:
        # Staging forces evaluation, so Spark's state advances even if the table already has this micro-batch.
        table.revise(stage(changed_rows), batch_id)

    run_streams(
        {name: (aggregate, upsert_batch)}, store, trigger_config, output_mode="update"
    )
    return table.read().drop("revision")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` with no watermark, so late duplicates are also dropped. The state store holds only keys.

    Spark shuffles every duplicate to its key's state partition, so each task first deduplicates its Arrow batches.
    """
    return stream.mapInArrow(
        partial(_deduplicate_within_batches, key=key), stream.schema
    ).dropDuplicates([key])


def _interval_to_seconds(spark: SparkSession, interval: str) -> float:
    end = F.timestamp_millis(F.lit(0)) + F.lit(interval).cast("interval")
    return spark.range(1).select(F.unix_millis(end)).first()[0] / 1000


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch[key].dictionary_encode().indices.to_numpy(), return_index=True
        )
        yield batch.take(first_indices)
