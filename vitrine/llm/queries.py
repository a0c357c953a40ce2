"""Queries that run each corpus operator on its input table, hashing long outputs for easy comparison.

Every query takes a Spark session and a folder that contains each table as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.adaptive_scan import nearest_neighbours
from vitrine.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from vitrine.llm.corpus import read
from vitrine.llm.decontamination import find_contamination
from vitrine.llm.embedding_dedup import embedding_classes
from vitrine.llm.license_scan import scan_licenses
from vitrine.llm.manifest import build_manifest
from vitrine.llm.packing import split_into_pieces, pack
from vitrine.llm.page_text import extract_main_text
from vitrine.llm.quality import fit_quality_model, score_quality
from vitrine.llm.secret_scan import NOVEL, PATTERNS, scan_secrets
from vitrine.llm.simhash import cluster_near_duplicates
from vitrine.llm.substrings import remove_duplicate_substrings
from vitrine.llm.token_files import read_token_files, write_token_files
from vitrine.session import new_temp_path

__all__ = [
    "simhash_components",
    "embedding_neighbours",
    "packed_pieces",
    "license_matches",
    "secret_findings",
    "token_file_round_trip",
    "page_main_text",
    "repeated_passages",
    "benchmark_contamination",
    "quality_scores",
    "manifest_proofs",
    "embedding_components",
    "conversation_faults",
    "repaired_conversations",
]

TOKENIZER_NAME = "word_bpe_49k.json"

# Brute-force DuckDB reference implementations of the queries with the same names.
REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), windows AS (
    SELECT doc_id, place, n_words, string_agg(word, ' ') OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 19 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), runs AS (
    SELECT is_item, id, n_words, list(word) OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), widths AS (
    SELECT DISTINCT least(n_words, 5) AS width FROM placed WHERE is_item
), shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(run[:width], ' ') AS shingle
    FROM runs, widths
    WHERE len(run) >= width AND (NOT is_item OR width = least(n_words, 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) / n_shingles AS containment, count(*) AS n_shared, n_shingles
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_shingles
HAVING 5 * count(*) >= 4 * n_shingles
"""


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def held_out() -> Column:
    """Return whether a ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").filter(~held_out())


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read(spark, folder, "documents"))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by cosine, excluding self-matches, of each embedding with an id divisible by 50."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = split_into_pieces(
        read(spark, folder, "documents"), tokenizer_file or default_tokenizer()
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    return scan_licenses(read(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per pattern, a digest of their spans, and all spans as ``kind:start:end``.

    A pattern's span covers its full match, so the span of an assignment starts at the variable name.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.array_size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read(spark, folder, "documents"), with_names=True).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != NOVEL)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the documents as token files to a shared temp folder, then read back each one's position and checksum."""
    output_dir = new_temp_path(spark)
    write_token_files(
        read(spark, folder, "documents"),
        output_dir,
        tokenizer_file or default_tokenizer(),
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    return extract_main_text(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence.

    Return each document's total and removed word counts, and a digest of the remaining text.
    """
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_substrings(read(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning one row per (document, item) pair."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, using a model trained without the held-out labels."""
    docs = read(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, folder))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Merkle root of the corpus, with each document's leaf hash and inclusion proof."""
    return build_manifest(read(spark, folder, "documents")).proofs()


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine >= 0.95) and the smallest id in its connected component."""
    return embedding_classes(read(spark, folder, "embeddings"))


def conversation_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's validation errors and the minimum-cost edits that repair it."""
    return repair_report(repair_conversations(read(spark, folder, "conversations")))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turns of all conversations after applying their minimum-cost repairs."""
    return repaired_turns(repair_conversations(read(spark, folder, "conversations")))
