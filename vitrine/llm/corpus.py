"""Corpus table schemas and the row key that operators use to identify rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import StagedTable
from vitrine.schemas import INT, LONG, STRING, TABLE_SCHEMAS, struct_schema
from vitrine.session import DEFAULT_SETTINGS

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": struct_schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": struct_schema(doc_id=LONG, quality=INT, toxic=INT),
    "benchmark": struct_schema(item_id=LONG, text=STRING),
    "pages": struct_schema(page_id=LONG, url=STRING, html=STRING),
    "conversations": struct_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
    "embeddings": TABLE_SCHEMAS["embeddings"],
}


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table. Rows are large, so set the recommended Arrow batch size limit if the session has none."""
    spark.conf.set(
        ARROW_BATCH_BYTES_CONF,
        spark.conf.get(
            ARROW_BATCH_BYTES_CONF, DEFAULT_SETTINGS[ARROW_BATCH_BYTES_CONF]
        ),
    )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitised ``text``, so other input columns cannot collide with internal ones."""
    return docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a composite key from the id and a hash of the text, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(sanitise_text()).alias("version"),
    )


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, with the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def drop_by_row_keys(docs: DataFrame, keys: DataFrame | StagedTable) -> DataFrame:
    """Drop documents whose ``row_key`` matches a ``key`` in ``keys`` (which must be distinct), keeping all columns."""
    return lookup_join(
        wrap_with_row_key(docs), keys, ["key"], "left_anti", spread_by=["key"]
    ).select("row.*")
