import random

import duckdb
import pytest

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.decontamination import drop_contaminated, find_contamination
from vitrine.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(BENCHMARK_CONTAMINATION_SQL).fetchall()
    matches_df = benchmark_contamination(spark, sample_dir)
    assert expected and unordered(matches_df) == unordered(expected)
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_finds_all_matches_across_item_sizes_and_with_common_prefix(
    spark, either_limits
):
    rng = random.Random(0)
    common_prefix = prose(-1, 12)
    items = [(size, prose(size, size + 4)) for size in range(1, 70)]
    items += [
        (100 + size, f"{common_prefix} {prose(100 + size, size)}")
        for size in range(1, 25)
    ]
    rows = []
    for item_id, text in items:
        for variant in range(4):
            words = text.split()
            num_trimmed = (len(words) - 4) // 5 + variant % 2
            excerpt = (
                words[num_trimmed:]
                if variant < 2
                else words[: len(words) - num_trimmed]
            )
            rows.append(
                (
                    10 * item_id + variant,
                    " ".join([prose(rng.random(), rng.choice([0, 300])), *excerpt]),
                )
            )
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in [(doc_id, shingles(text)) for doc_id, text in rows]
        for item_id, item_shingles in [
            (item_id, shingles(text)) for item_id, text in items
        ]
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), common_items=4
    )
    assert unordered(matches_df.drop("containment")) == unordered(expected)


def test_finds_items_shorter_than_shingle_in_longer_documents(spark, either_limits):
    items = [
        (size, " ".join(f"w{size}x{i}" for i in range(size))) for size in range(1, 7)
    ]
    templates = ["{}", f"{{}} {prose(1, 30)}", f"{prose(2, 30)} {{}}", "a {0} b {0} c"]
    contaminated = [
        (10 * size + i, template.format(text))
        for size, text in items
        for i, template in enumerate(templates)
    ]
    clean = [
        (-size, f"{prose(size, 9)} {text}s {prose(-size, 9)}") for size, text in items
    ]
    expected = [
        (doc_id, doc_id // 10, 1.0, *[max(doc_id // 10 - 4, 1)] * 2)
        for doc_id, _ in contaminated
    ]
    docs = documents(spark, contaminated + clean)
    benchmark_df = benchmark(spark, items)
    assert unordered(find_contamination(docs, benchmark_df)) == unordered(expected)
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        conn.register("benchmark", benchmark_df.select("item_id", "text").toArrow())
        assert unordered(conn.sql(BENCHMARK_CONTAMINATION_SQL).fetchall()) == unordered(
            expected
        )


def test_edge_case_rows_are_checked_independently(spark):
    item = prose(1, 20)
    text_with_item = (
        f"{prose(2, 50_000)} «{item.upper().replace(' ', ',\n')}»%%% {prose(3, 9)}"
    )
    contaminated = [
        (908, text_with_item),
        (None, item),
        (5, item),
        (5, item),
        (6, "just these"),
    ]
    contaminated += [(7, "not just these words in a row")]
    clean = [*make_edge_case_documents(), (8, "just not these words in a row")]
    docs = documents(spark, clean + contaminated)
    benchmark_df = benchmark(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, "Just these.")],
    )
    matches_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "item_id", "containment"
    )
    assert unordered(matches_df) == unordered(
        [(908, 1, 1.0), (None, 1, 1.0), (5, 1, 1.0), (6, None, 1.0), (7, None, 1.0)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and unordered(
        clean_df.select("doc_id", "text")
    ) == unordered(clean)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, prose(1, 9))]), ([(1, prose(1, 9))], [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert find_contamination(documents(spark, rows), benchmark(spark, items)).isEmpty()
