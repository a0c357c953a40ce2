"""Session defaults, operator tuning thresholds, and the shared checkpoint directory."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.vitrine.broadcastBytes"
ROWS_PER_TASK = "spark.vitrine.rowsPerTask"
RETENTION_SECONDS = "spark.vitrine.retentionSeconds"
STRIP_PIXELS = "spark.vitrine.stripPixels"
IN_FILTER_THRESHOLD = "spark.sql.parquet.pushdown.inFilterThreshold"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rows hold vectors and images, so batches with the default row counts would be very large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Lets predicate pushdown skip non-matching Parquet pages when looking up thousands of keys.
    IN_FILTER_THRESHOLD: "200",
    # Fail and retry a task whose Python worker connection has stalled, instead of hanging indefinitely.
    "spark.python.worker.idleTimeoutSeconds": "900",
    "spark.python.worker.killOnIdleTimeout": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("vitrine").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task. Skewed keys above this limit are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "50000"))


def retention_seconds(spark: SparkSession) -> float:
    """Return how long a superseded commit is retained for jobs that may still be reading it."""
    return float(spark.conf.get(RETENTION_SECONDS, str(6 * 3600)))


def strip_pixels(spark: SparkSession) -> int:
    """Return the maximum number of pixels decoded at once per image. Larger images are decoded in strips."""
    if (pixels := int(spark.conf.get(STRIP_PIXELS, str(1 << 24)))) not in range(
        1, 1 << 29
    ):
        raise ValueError(f"{STRIP_PIXELS} must be positive and below {1 << 29}")
    return pixels


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of file bytes that one task should read."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for compute-heavy work: at least one per core, scaling with ``row_count``."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(cores, math.ceil(row_count / 200_000)),
        max(8 * cores, shuffle_partitions(spark)),
    )


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, and return their results once all have finished."""
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
    return [future.result() for future in futures]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is also made the target of ``checkpoint()``.

    Only a local session may leave it unset, and then gets a temporary folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="vitrine-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/vitrine-{uuid.uuid4().hex}"
