import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.corpus import SCHEMAS
from vitrine.llm.queries import default_tokenizer

BENCHMARK_ITEM = prose(5000, 20)
# The low-quality documents and the password are synthetic test data.
LOW_QUALITY_DOCS = [
    (doc_id, prose(doc_id, 150).replace(" ", " | ")) for doc_id in range(100, 160)
]
CLEAN_DOCS = [(doc_id, prose(doc_id, 150)) for doc_id in range(100)]
DOC_WITH_SECRET = (203, f"{prose(203, 150)} password: not-a-real-one")
INJECTED_DOCS = [
    (200, CLEAN_DOCS[7][1]),
    (201, CLEAN_DOCS[8][1].replace(" ", "\n", 3)),
    (202, f"{prose(202, 150)} {BENCHMARK_ITEM}"),
    DOC_WITH_SECRET,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": [
            (doc_id, text, "en", None, len(text))
            for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
        ],
        "labels": [
            (doc_id, int(doc_id < 100), 0)
            for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, folder, out):
    chunks = corpus_pipeline.run(spark, folder, out).collect()
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    redacted = (203, f"{prose(203, 150)} password: [REDACTED]")
    for stage_df, expected_injected in zip(
        stage_dfs,
        [INJECTED_DOCS, INJECTED_DOCS[2:], [DOC_WITH_SECRET], [redacted]],
        strict=True,
    ):
        assert stage_df.schema == SCHEMAS["documents"]
        assert unordered(stage_df) == unordered(
            (doc_id, text, "en", None, len(text))
            for doc_id, text in CLEAN_DOCS + expected_injected
        )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert unordered(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in chunks
    ) == unordered(
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for doc_id, text in [*CLEAN_DOCS, redacted]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = documents(spark, make_edge_case_documents()).selectExpr(
        "*", "string(null) AS lang", "bigint(null) AS n_chars"
    )
    stage_df = stage(spark, docs, folder)
    assert {906, 907, 908, None} <= {
        row.doc_id for row in stage_df.select("doc_id").collect()
    }
    assert stage_df.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
    assert stage(spark, docs.limit(0), folder).isEmpty()
