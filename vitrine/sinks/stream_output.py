"""Append-only outputs, written one micro-batch at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.folders import exists, glob_paths

FILE_SINK_CLASS = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
PARQUET_FORMAT_CLASS = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetFileFormat"
)


class StreamOutput:
    """A directory written by Spark's streaming file sink.

    The sink logs the files of each committed micro-batch and compacts that log as it grows, so ``spark.read.parquet``
    and ``readStream`` need no directory listing and never see a partial or duplicate write. ``writeStream`` allows
    only one sink per query; this class writes to an additional one from within ``foreachBatch``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/_spark_metadata")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it, or a later one, is already committed."""
        jvm = self.spark._jvm
        partition_columns = jvm.PythonUtils.toSeq([])
        options = jvm.PythonUtils.toScalaMap({})
        session = df._jdf.sparkSession()
        parquet = getattr(jvm, PARQUET_FORMAT_CLASS)()
        sink = getattr(jvm, FILE_SINK_CLASS)(
            session, self.path, parquet, partition_columns, options
        )
        # The sink's log must have no gaps, so backfill skipped batch ids with empty batches.
        if batch_id and not glob_paths(
            self.spark, f"{self.path}/_spark_metadata/{batch_id - 1}{{,.compact}}"
        ):
            for skipped_id in range(self._next_batch(), batch_id):
                sink.addBatch(skipped_id, df.limit(0)._jdf)
        sink.addBatch(batch_id, df._jdf)

    def read(self) -> DataFrame:
        """Read all committed micro-batches. A schema is required if none has been written yet."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(self.path)

    def _next_batch(self) -> int:
        entries = glob_paths(self.spark, f"{self.path}/_spark_metadata/[0-9]*")
        return 1 + max(
            (int(path.rpartition("/")[2].removesuffix(".compact")) for path in entries),
            default=-1,
        )
