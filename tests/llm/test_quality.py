import math
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.corpus import read
from vitrine.llm.quality import drop_low_quality, fit_quality_model, score_quality
from vitrine.llm.queries import held_out, quality_scores


def make_text(seed: int) -> str:
    """Return prose, corrupted into one of two kinds of synthetic low-quality text for every third seed."""
    text = prose(seed, 40 + seed % 300)
    return (
        text
        if seed % 3
        else text.replace(" ", " | ") if seed % 2 else text.upper().replace(" ", "!! ")
    )


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int").withColumn(
        "text", F.lit("the caller's")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_documents(),
            *((doc_id, make_text(doc_id)) for doc_id in range(600)),
        ],
    )
    edge_cases = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (900, 0),
        (906, 1),
        (907, 1),
        (908, 1),
        (10**9, 0),
    ]
    return fit_quality_model(
        docs,
        labels(spark, [*edge_cases, *((n, int(n % 3 > 0)) for n in range(600))]),
        sample_size=400,
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.1"
    rows = (
        quality_scores(spark, data_dir)
        .join(read(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted for row in eval_rows if row.quality]) > 0.99
    assert np.mean([row.predicted for row in eval_rows if not row.quality]) < 0.1
    assert np.mean([(row.score - row.quality) ** 2 for row in eval_rows]) < 0.01


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark, sample_dir, out):
    flipped = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    read(spark, sample_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{out}/labels.parquet"
    )
    projected_df = read(spark, sample_dir, "documents").select("doc_id", "text")
    projected_df.repartition(5).write.parquet(f"{out}/documents.parquet")
    assert unordered(quality_scores(spark, out)) == unordered(
        quality_scores(spark, sample_dir)
    )


def test_drops_only_low_quality_unseen_documents(spark, model):
    docs = documents(
        spark, ((doc_id, make_text(doc_id)) for doc_id in range(1000, 1150))
    )
    result_df = drop_low_quality(docs, model)
    assert result_df.columns == docs.columns
    assert sorted(row.doc_id for row in result_df.collect()) == [
        doc_id for doc_id in range(1000, 1150) if doc_id % 3
    ]


def reference_score(model, text: str | None) -> float:
    """Compute the quality score of a single text, using a new compressor for each chunk."""
    content = (text or "").encode()
    chunk_size = max(1, math.ceil(len(content) / max(1, round(len(content) / 512))))
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": 0,
        "write_dict_id": 0,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=512, dict_size=32 << 10, **frame_options
    )

    def compressed_size(dictionary: bytes, start: int) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        return len(compressor.compress(content[start : start + chunk_size]))

    dictionaries = model.dictionaries[
        xxh3_64_intdigest(content) % len(model.dictionaries)
    ]
    bad, good = (
        sum(compressed_size(d, start) for start in range(0, len(content), chunk_size))
        for d in dictionaries
    )
    (w_margin, w_ratio, bias), length = model.weights, len(content) + 32
    return 1 / (
        1
        + math.exp(
            -w_margin * (bad - good) / length
            - w_ratio * math.log((bad + 16) / length)
            - bias
        )
    )


def test_scores_match_reference_implementation(spark, model):
    mixed_quality_rows = [
        (n, f"{prose(n, 200 - n)} {prose(-n, n).replace(' ', ' | ')}")
        for n in range(0, 200, 2)
    ]
    rows = [*make_edge_case_documents(), *mixed_quality_rows]
    expected = [reference_score(model, text) for _, text in rows]
    assert sum(0.1 < score < 0.9 for score in expected) > 5
    actual = [
        row.score for row in score_quality(documents(spark, rows), model).collect()
    ]
    assert actual == pytest.approx(expected, abs=1e-12)


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = [*make_edge_case_documents(), (1, f"{prose(1, 300)} {make_text(3) * 200}")]
    results = score_quality(documents(spark, rows), model).collect()
    score_by_row = {
        row: result.score for row, result in zip(rows, results, strict=True)
    }
    assert score_by_row[900, None] == score_by_row[901, ""] == score_by_row[None, None]
    assert score_by_row[rows[-1]] < 0.3 < score_by_row[906, prose(906, 60_000)]
    assert score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "given, score",
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, given, score):
    docs = documents(spark, [(1, None), (2, "")])
    result_df = score_quality(docs, fit_quality_model(docs, labels(spark, given)))
    assert [row.score for row in result_df.collect()] == pytest.approx([score, score])
