"""Text point files, partitioned by name."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.folders import make_folder, move, touch
from vitrine.operators.joins import lookup_join, repartition_with_salt
from vitrine.schemas import STRING, struct_schema
from vitrine.session import rows_per_task, get_partition_count
from vitrine.sinks.commits import SUPERSEDED_MARKER, Commit, CommitLog

# Point sets are hashed into this many directories, which keeps each small enough for one task to list.
NUM_BUCKETS = 64
# On a local disk Hadoop writes a checksum next to each file, which would make a manually edited file unreadable.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class PointFiles:
    """Text files under ``lines``, which holds only the latest write, laid out as ``<commit>/shelf=<n>/set=<folder>``.

    Spark commits each write in place, so the previous one stays readable until it completes. The previous write is then
    deleted if this run created it, or otherwise moved to ``earlier``, where it expires like any superseded commit.
    A name can be any text, so its directory is a readable prefix plus a hash, which is safe on file systems that are
    case-insensitive or restrict length and characters. The ``names`` lookup table maps directories back to names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.lines = CommitLog(spark, f"{path}/lines")
        self.names = CommitLog(
            spark, f"{path}/names", struct_schema(set=STRING, name=STRING)
        )

    def write(
        self,
        df: DataFrame,
        name_col: str,
        line: Column,
        order_col: str,
        counted: DataFrame | None = None,
    ) -> None:
        """Write the non-null lines, partitioned by name. A very large set is split into several sorted files.

        Sizing the sets takes an extra pass over ``df``. ``counted`` can supply the same names from a cheaper source.
        """
        names = (
            (counted or df)
            .groupBy(F.col(name_col).alias("name"))
            .count()
            .withColumn("set", _build_folder_name("name"))
        )
        sizes = Observation()
        metrics = F.max("count").alias("largest"), F.sum("count").alias("total")
        commit_number = self.names.save(
            names.observe(sizes, *metrics).write.format("parquet")
        ).number
        num_partitions = get_partition_count(self.spark, sizes.get["total"] or 0)
        is_skewed = (sizes.get["largest"] or 0) > rows_per_task(self.spark)
        lines = (
            (
                repartition_with_salt(df, num_partitions, [name_col], [order_col])
                if is_skewed
                else df.repartition(num_partitions, name_col)
            )
            .select(
                _build_folder_name(name_col).alias("set"),
                order_col,
                F.explode(F.array(line)).alias("value"),
            )
            .filter(F.col("value").isNotNull())
            .withColumn("shelf", F.pmod(F.hash("set"), F.lit(NUM_BUCKETS)))
            .sortWithinPartitions("shelf", "set", order_col)
            .drop(order_col)
        )
        writer = (
            lines.write.format("text")
            .partitionBy("shelf", "set")
            .options(**NO_LOCAL_CHECKSUMS)
        )
        self._keep_only(self.lines.save(writer, commit_number))
        self.names.keep_latest()

    def read(self) -> DataFrame:
        """Return the ``name`` and ``line`` of every row in the latest complete write."""
        if not (latest := self.lines.latest()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        lines = self.spark.read.schema(
            struct_schema(value=STRING, shelf=STRING, set=STRING)
        ).text(latest.path)
        names = self.names.read([self.names.find(latest.number)])
        return lookup_join(lines, names, ["set"]).select(
            "name", F.col("value").alias("line")
        )

    def _keep_only(self, current_commit: Commit) -> None:
        """Remove earlier writes, including interrupted ones, because plain-text readers are unaware of commits."""
        for commit in self.lines.folders():
            if commit.name != current_commit.name and not self.lines.discard(commit):
                touch(self.spark, f"{commit.path}/{SUPERSEDED_MARKER}")
                make_folder(self.spark, f"{self.path}/earlier")
                move(self.spark, commit.path, f"{self.path}/earlier/{commit.name}")


def _build_folder_name(name_col: str) -> Column:
    prefix = F.substring(F.regexp_replace(name_col, "[^A-Za-z0-9_]+", "_"), 1, 40)
    return F.concat(prefix, F.lit("-"), F.substring(F.sha2(name_col, 256), 1, 32))
