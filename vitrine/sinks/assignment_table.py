"""The assignments table, which maps each image to its cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import DOUBLE, INT, LONG, STRING, struct_schema
from vitrine.sinks.upserts import StreamTable

# A writer may store a hash of its inputs in ``basis`` to detect stale rows later.
ASSIGNMENT_SCHEMA = struct_schema(
    id=STRING,
    keyword=STRING,
    cluster_id=INT,
    cluster_index=INT,
    distance=DOUBLE,
    batch_version=LONG,
    basis=LONG,
)


class AssignmentTable(StreamTable):
    """A batch overwrites the table; other jobs upsert individual images. A row without a cluster is a tombstone."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ASSIGNMENT_SCHEMA, ["id"])

    def present(self, merged: DataFrame) -> DataFrame:
        return merged.filter(F.col("cluster_id").isNotNull())

    def assign_all(self, assignments: DataFrame) -> None:
        self.replace_all(
            assignments.withColumn("revision", F.lit(self.log.next_number()))
        )

    def assign_some(self, assignments: DataFrame) -> None:
        self.revise(assignments, self.log.next_number())
