"""A text quality classifier based on two zstandard dictionaries, one trained on good text and one on bad.

A text compresses better with the dictionary of its own class. Texts are compressed in short chunks, since on long
input the compressor soon relies more on the text itself than on either dictionary. Logistic regression maps the
per-byte difference in compressed size to a probability. The bad dictionary's compression ratio is a second feature,
because highly repetitive text compresses to almost nothing with both dictionaries and so shows no difference.

Texts are assigned to folds by hash, and each fold's dictionaries are trained on the other folds. This prevents
leakage: no text is scored with a dictionary trained on it, so probabilities hold for both labelled and unseen text.
"""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitrine.llm.corpus import sanitise_text, select_doc_texts
from vitrine.operators.ranking import first_per_key, lot
from vitrine.operators.staging import stage_with_stats, stage

CHUNK_BYTES = 512
DICTIONARY_BYTES = 32 << 10
COMPRESSION_LEVEL = 3
NUM_FOLDS = 4
# Added to every text's length, so that very short texts provide only weak evidence.
SMOOTHING_BYTES = 32
RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Per-fold (bad, good) compression dictionaries, plus the two feature weights and the intercept."""

    dictionaries: list[tuple[bytes, bytes]]
    weights: tuple[float, float, float]

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is good, based only on its full content. Null is scored as empty."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (_compute_features(texts, self.dictionaries) * self.weights).sum(
                        axis=1
                    )
                )
            )

        return quality_score(sanitise_text(column))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    sample_bytes: int = 4 << 20,
) -> QualityModel:
    """Train on at most ``sample_size`` documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    All sampled documents are used to calibrate the score. Each class's dictionaries are trained on as many whole
    documents as fit in ``sample_bytes``; no other text is collected to the driver. Null ids, other label values and
    labels without a matching document are ignored, and conflicting labels resolve to the lower value. With no
    labels, every score is 0.5. With only one class, every score is the smoothed class prior.
    """
    examples = stage(_sample_labelled_docs(docs, labels, sample_size))
    training_rows = _remove_shared_lines(_select_within_budget(examples, sample_bytes))
    dictionaries = [
        _build_dictionaries([row for row in training_rows if row["fold"] != fold])
        for fold in range(NUM_FOLDS)
    ]

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_features(texts, dictionaries).tolist(), pa.list_(pa.float64())
        )

    feature_rows = sorted(
        examples.select(
            "doc_id", "quality", extract_features("text").alias("measures")
        ).collect()
    )
    weights = _fit_logistic_regression(
        np.array([row.measures for row in feature_rows]),
        np.array([row.quality for row in feature_rows]),
    )
    return QualityModel(dictionaries, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) for each row.

    Identical texts get the same score regardless of their ids, which may be null or duplicated. Null and empty texts
    get the baseline (no-evidence) score. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving all input columns regardless of their names.

    Texts are scored in full, and null is scored as empty. Duplicate rows are kept or dropped together, and empty
    input returns no rows.
    """
    return docs.filter(model.score() >= threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    min_quality = F.min("quality").cast("int").alias("quality")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(min_quality)
    )
    matched_labels = stage_with_stats(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = (
        matched_labels.rows.filter(lot("doc_id") * matched_labels.count <= sample_size)
        .orderBy(lot("doc_id"))
        .limit(sample_size)
    )
    labelled_docs = select_doc_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return first_per_key(labelled_docs, ["doc_id"], [F.xxhash64("text")])


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks of about ``CHUNK_BYTES``."""
    chunk_size = -(-len(text) // max(1, round(len(text) / CHUNK_BYTES))) or 1
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _select_within_budget(examples: DataFrame, budget_bytes: int) -> list[dict]:
    """Collect whole examples in random order, skipping any that exceed their class's remaining byte budget."""
    sizes = examples.select(
        lot("doc_id"), "doc_id", "quality", F.octet_length("text")
    ).collect()
    remaining_bytes = [budget_bytes, budget_bytes]
    selected_ids = []
    for _, doc_id, quality, size in sorted(sizes):
        if size <= remaining_bytes[quality]:
            remaining_bytes[quality] -= size
            selected_ids.append(doc_id)
    ids_df = examples.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    selected_examples = examples.join(F.broadcast(ids_df), "doc_id").select(
        lot("doc_id").alias("lot"), "quality", F.col("text").cast("binary")
    )
    return selected_examples.toArrow().sort_by("lot").to_pylist()


def _assign_fold(text: bytes) -> int:
    return xxh3_64_intdigest(text) % NUM_FOLDS


def _remove_shared_lines(examples: list[dict]) -> list[dict]:
    """Add each example's ``fold`` and ``chunks``, excluding lines that occur in multiple examples from the chunks.

    Otherwise a dictionary would learn boilerplate first and bias every short text containing it towards its class.
    """
    doc_frequency = Counter(
        line for row in examples for line in set(row["text"].split(b"\n"))
    )

    def strip_boilerplate(text: bytes) -> bytes:
        return b"\n".join(
            line for line in text.split(b"\n") if doc_frequency[line] == 1
        )

    return [
        row
        | {
            "fold": _assign_fold(row["text"]),
            "chunks": _split_into_chunks(strip_boilerplate(row["text"])),
        }
        for row in examples
    ]


def _build_dictionaries(examples: list[dict]) -> tuple[bytes, bytes]:
    def build_dictionary(quality: int) -> bytes:
        chunks = list(
            dict.fromkeys(
                chunk
                for row in examples
                if row["quality"] == quality
                for chunk in row["chunks"]
            )
        )
        try:
            dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES,
                chunks,
                k=256,
                d=8,
                level=COMPRESSION_LEVEL,
                split_point=1.0,
            )
        except zstandard.ZstdError:
            # Not enough training data: fall back to using all of the text as a raw-content dictionary.
            return b"".join(chunks)
        return dictionary.as_bytes()

    return build_dictionary(0), build_dictionary(1)


def _build_compressors(
    dictionaries: tuple[bytes, bytes],
) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=DICTIONARY_BYTES,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_dict_id=0,
    )
    zstd_dicts = (
        zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        for dictionary in dictionaries
    )
    return [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
        for dictionary in zstd_dicts
    ]


def _compute_features(
    texts: pa.Array, dictionaries: list[tuple[bytes, bytes]]
) -> np.ndarray:
    """Return one feature vector per text.

    The features are the per-byte saving of the good dictionary over the bad one, the log compression ratio with the
    bad dictionary, and a constant for the intercept.
    """
    compressors = list(map(_build_compressors, dictionaries))
    features = np.ones((len(texts), 3))
    for row, text in enumerate(
        scalar.as_py() for scalar in texts.cast(pa.large_binary())
    ):
        chunks, smoothed_length = _split_into_chunks(text), len(text) + SMOOTHING_BYTES
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors[_assign_fold(text)]
        )
        features[row, :2] = (bad_size - good_size) / smoothed_length, math.log(
            (bad_size + SMOOTHING_BYTES / 2) / smoothed_length
        )
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    num_good = int(labels.sum())
    num_bad = int(len(labels) - labels.sum())
    if not num_good or not num_bad:
        return 0.0, 0.0, float(np.log((num_good + 1) / (num_bad + 1)))
    mean = features.mean(axis=0) * [1, 1, 0]
    std = features.std(axis=0)
    std[std < 1e-9] = 1
    standardised = (features - mean) / std
    weights = np.zeros(3)
    for _ in range(100):
        scores = _sigmoid(standardised @ weights)
        hessian = (
            standardised.T * (scores * (1 - scores))
        ) @ standardised + RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, standardised.T @ (scores - labels) + RIDGE_PENALTY * weights
        )
        weights -= step / max(1, np.abs(step).max())
    weights /= std
    return float(weights[0]), float(weights[1]), float(weights[2] - weights @ mean)
