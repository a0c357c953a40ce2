from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.building import (
    append_rows,
    at,
    cell,
    make_cluster_row,
    create_df,
    make_image_row,
    make_speed_write_row,
    collect_sorted_tuples,
    version,
)
from vitrine.plans import upkeep
from vitrine.schemas import LONG, TABLE_SCHEMAS, struct_schema
from vitrine.session import RETENTION_SECONDS
from vitrine.sinks.commits import CommitLog
from vitrine.sinks.image_table import pivot_cells_to_timestamped_rows
from vitrine.sinks.store import Store


def test_failed_write_preserves_previous_version(spark, out):
    log = CommitLog(spark, out)
    log.write(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        log.write(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(
                    F.raise_error("disk full")
                )
            )
        )
    assert (
        collect_sorted_tuples(log.read())
        == collect_sorted_tuples(log.read_latest())
        == [(0,), (1,)]
    )


def test_commit_without_success_marker_is_ignored(spark, out):
    log = CommitLog(spark, out, spark.range(0).schema)
    writer = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{out}/00000000-0-x")
    assert list(Path(out).glob("*/*.parquet")) and log.read().count() == 0


def test_numbered_commit_is_idempotent(spark, out):
    log = CommitLog(spark, out)
    assert log.write_and_count(spark.range(2), 5, size=F.count("*"))[1] == {"size": 2}
    assert log.write_and_count(spark.range(7), 5, size=F.count("*"))[1] == {"size": 2}
    assert log.read().count() == 2 and log.next_number() == 6


def test_compaction_preserves_per_column_timestamps(spark, out):
    table = Store(spark, out).images

    def upsert_cells(*cells):
        table.upsert(
            pivot_cells_to_timestamped_rows(
                create_df(spark, cells, TABLE_SCHEMAS["image_cells"])
            )
        )

    upsert_cells(cell("x", "features", 9, "f"))
    upsert_cells(cell("x", "keyword", 1, "old"), cell("x", "image_path", 5, "/new"))
    table.compact()
    assert (len(table.log.commits()), len(table.log.superseded())) == (1, 2)
    upsert_cells(
        cell("x", "keyword", 2, "late but newer"),
        cell("x", "image_path", 4, "/late and older"),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("x", "late but newer", "/new", "f", at(9))
    ]


def test_merge_image_cells_is_idempotent(spark, awkward, out):
    merged = collect_sorted_tuples(
        upkeep.merge_image_cells(spark, awkward.folder, out).drop("action")
    )
    upkeep.merge_image_cells(spark, awkward.folder, out)
    assert collect_sorted_tuples(Store(spark, out).images.read()) == merged


def test_older_speed_write_does_not_overwrite_newer(spark, tmp_path, out):
    for hours in (5, 3, 5):
        source = append_rows(
            tmp_path / str(hours),
            speed_writes=[
                make_speed_write_row("a", 0, hours, 0, [], [], f"at {hours}")
            ],
        )
        assert collect_sorted_tuples(
            upkeep.upsert_speed_table(spark, source, out), "member_id"
        ) == [("at 5",)]


def test_upsert_triggers_auto_compaction(spark, out):
    table = Store(spark, out).speed
    table.compact_after = 3
    for hours in range(4):
        table.upsert(
            create_df(
                spark,
                [make_speed_write_row("a", hours % 2, hours, 0, [], [], str(hours))],
                TABLE_SCHEMAS["speed_writes"],
            )
        )
    assert len(table.log.commits()) == 2
    assert collect_sorted_tuples(table.state(), "cluster_index", "member_id") == [
        (0, "2"),
        (1, "3"),
    ]


def test_stream_table_auto_compacts_and_ignores_replayed_batches(spark, out):
    table = Store(spark, out).stream_table(
        "totals", struct_schema(key=LONG, total=LONG), ["key"]
    )
    table.compact_after = 2
    for batch_id in range(7):
        for total in (batch_id, -1):
            table.revise(
                create_df(spark, [(batch_id % 2, total)], "key long, total long"),
                batch_id,
            )
    assert [commit.level for commit in table.log.commits()] == [2, 1, 0]
    assert collect_sorted_tuples(table.read(), "key", "total") == [(0, 6), (1, 5)]


def test_run_deletes_only_its_own_superseded_commits_after_retention_period(
    spark, out, configure, monkeypatch
):
    table = Store(spark, out).stream_table("totals", struct_schema(key=LONG), ["key"])
    table.compact_after = 2
    for batch_id in range(3):
        table.revise(create_df(spark, [(batch_id,)], "key long"), batch_id)
        if not batch_id:
            monkeypatch.setattr("vitrine.sinks.commits._made_here", {})
    assert len(table.log.superseded()) == 2
    configure({RETENTION_SECONDS: 0})
    table.compact()
    assert [commit[:2] for commit in table.log.superseded()] == [(0, 0)]
    assert collect_sorted_tuples(table.read(), "key") == [
        (0,),
        (1,),
        (2,),
    ] and table.has(2)
    assert collect_sorted_tuples(table.read_matching([1, 7]), "key") == [(1,)]


def test_refresh_removes_stale_cluster_indexes_and_is_idempotent(spark, tmp_path, out):
    far_future = 10**6
    source = append_rows(
        tmp_path,
        speed_writes=[
            make_speed_write_row(key, index, far_future, 0, [], [], "old")
            for key in "ab"
            for index in (0, 1)
        ],
        batch_clusters=[
            make_cluster_row("a", 7, 1, "new"),
            make_cluster_row("b", 1, 0, "new"),
        ],
        images=[make_image_row("new", "a")],
    )
    upkeep.refresh_speed_table(spark, source, out)
    table = Store(spark, out).speed
    expected = [
        ("a", 0, version(1), "new"),
        ("b", 0, version(0), "old"),
        ("b", 1, version(0), "old"),
    ]
    assert (
        collect_sorted_tuples(
            table.state(), "keyword", "cluster_index", "batch_version", "member_id"
        )
        == expected
    )

    rows_before = collect_sorted_tuples(table.read())
    table.compact()
    assert (
        collect_sorted_tuples(
            upkeep.refresh_speed_table(spark, source, out), "refreshed"
        )
        == [(False,)] * 3
    )
    assert collect_sorted_tuples(table.read()) == rows_before
