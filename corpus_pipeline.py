"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Stage output is written to Parquet and read back, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.corpus import read
from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import drop_low_quality, fit_quality_model
from vitrine.llm.queries import default_tokenizer, read_training_labels
from vitrine.llm.secret_scan import redact_secrets
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.session import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. A score equal to the threshold passes.

    Texts are scored without truncation, and null is treated as empty. Duplicate rows are all kept or all dropped.
    If there are no usable labels, every row is kept. Other columns are preserved regardless of name, and empty
    input returns no rows.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, as a single row even if it is duplicated.

    Fingerprints cover the full text, and null and empty texts form one group. Other columns are preserved regardless
    of name, and empty input returns no rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of its position or the text length.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped. Other columns are preserved
    regardless of name, and empty input returns no rows.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, regardless of its position or the text length.

    Overlapping secrets share one marker. All rows are kept, including duplicates. Null texts, empty texts and texts
    without secrets are unchanged. Other columns are preserved regardless of name, and empty input returns no rows.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs, their checksum and its position. Token IDs are never shuffled.

    Long texts are split into chunks without truncation, and a null or empty text yields only the end-of-text token.
    Duplicate rows are packed separately. Other columns are dropped regardless of name, and empty input returns no rows.
    """
    return pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under ``out_dir`` or a new shared temp directory.

    Empty input runs through every stage and returns no rows.
    """
    out_dir = out_dir or new_temp_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{out_dir}/{name}")
    return docs
