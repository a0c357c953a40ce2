"""Helpers for running jobs under test concurrently, with low size limits, or with injected failures."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK
from vitrine.sinks.commits import CommitLog
from vitrine.sinks.stream_output import StreamOutput
from vitrine.streaming.runner import Pace

# Limits low enough that a few dozen rows exercise the code paths for large datasets.
LOW_LIMIT_CONF = {
    BROADCAST_BYTES: 0,
    ROWS_PER_TASK: 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping(after_write: Callable[[str], bool]) -> Iterator[None]:
    """Raise ``Stopped`` right after a write to any table whose path satisfies ``after_write``."""

    def inject_failure_after(sink_class: type, method_name: str):
        original_write = getattr(sink_class, method_name)

        def write_then_maybe_fail(table, *args):
            result = original_write(table, *args)
            if after_write(table.path):
                raise Stopped(f"stopped after {table.path}")
            return result

        return patch.object(sink_class, method_name, write_then_maybe_fail)

    with inject_failure_after(CommitLog, "_save"), inject_failure_after(
        StreamOutput, "append"
    ):
        yield


@contextmanager
def started_ahead(request, run: Callable[..., None]) -> Iterator[dict[str, Future]]:
    """Submit ``run`` with the parameters of each selected test in the module, and yield the futures by test name.

    Jobs on small tables mostly wait for the scheduler, so running them concurrently is much faster.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            item.name: pool.submit(run, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def single_file_batch_args(job: Callable) -> dict:
    """Return the keyword arguments that limit a streaming job to one input file per micro-batch."""
    return {"pace": Pace(files_per_batch=1)} if "pace" in job.__annotations__ else {}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows its scan nodes output after file pruning and page skipping."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        (df := df.select("*")).collect()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


class RowCounter:
    """Counts the rows Spark reads from instrumented DataFrames, including on every recomputation."""

    def __init__(self, spark: SparkSession):
        self.total = spark.sparkContext.accumulator(0)

    def watch(self, df: DataFrame) -> DataFrame:
        total = self.total

        def count_rows(batches):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)
