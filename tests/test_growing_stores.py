"""Tests for read cost as a store's history grows, and for cleanup of obsolete data. All images are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.building import (
    append_rows,
    at,
    cell,
    make_cluster_row,
    descriptor,
    encoded,
    event,
    create_df,
    make_image_row,
    make_speed_write_row,
    to_arrow_table,
    collect_sorted_tuples,
    version,
)
from tests.support.running import Stopped, count_scanned_rows, stopping
from vitrine.cli import main
from vitrine.operators.snapshots import current_clusters, read_recent_batches
from vitrine.plans import point_files
from vitrine.plans.audits import audit_image_store
from vitrine.plans.reclaim import reclaim_store_space
from vitrine.schemas import LONG, STRING, TABLE_SCHEMAS, struct_schema
from vitrine.session import RETENTION_SECONDS
from vitrine.sinks import cluster_table, commits, file_table, upserts
from vitrine.sinks.image_table import images_to_timestamped_rows
from vitrine.sinks.store import Store
from vitrine.sources import tables
from vitrine.sources.files import read_point_folder
from vitrine.streaming import history, snapshot_feed, speed
from vitrine.streaming.runner import Pace


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


@pytest.fixture
def start_another_run(monkeypatch):
    """Return a function that simulates a process restart by clearing the in-memory record of writes."""

    def reset_write_tracking() -> None:
        monkeypatch.setattr(commits, "_made_here", {})
        monkeypatch.setattr(cluster_table, "_pointers_made_here", {})

    return reset_write_tracking


def list_files_recursively(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def local(paths) -> set[Path]:
    return {Path(path.removeprefix("file:")) for path in paths}


def publish(store: Store, hours: float, *members: str, keyword: str = "cat") -> None:
    rows = [
        make_cluster_row(keyword, cluster_id, hours, member, cluster_id)
        for cluster_id, member in enumerate(members, 1)
    ]
    store.clusters.take_in(
        create_df(store.spark, rows, TABLE_SCHEMAS["batch_clusters"]).repartition(2)
    )


def test_image_reads_scale_with_key_count_not_store_size(spark, store, monkeypatch):
    ids_df = spark.range(400_000, numPartitions=8)
    files_df = ids_df.selectExpr(
        "string(id) AS file_path",
        "now() AS modified_at",
        "unhex(md5(string(id))) AS content",
    )
    store.files.upsert(files_df)
    read_row_group = pq.ParquetFile.read_row_group
    row_groups = []

    def spy_read_row_group(*args, **kwargs):
        row_groups.append(read_row_group(*args, **kwargs))
        return row_groups[-1]

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", spy_read_row_group)
    for step in (6400, 79):
        keys_df = ids_df.filter(f"id % {step} = 0").selectExpr(
            "string(id) AS file_path"
        )
        key_count = keys_df.count()
        entries = (
            store.files.index.read_matching(keys_df).orderBy("part", "row").toArrow()
        )
        row_groups.clear()
        assert (
            sum(
                map(
                    len,
                    file_table.read_pictures(
                        entries.to_batches(), store.files.log.path
                    ),
                )
            )
            == key_count
        )
        assert sum(map(len, row_groups)) <= 16 * key_count < 100_000
    assert key_count > upserts.PUSHED_KEYS
    assert (
        store.files.read_matching(keys_df)
        .filter("content = unhex(md5(file_path))")
        .count()
        == key_count
    )


def test_plain_table_lookup_reads_images_only_from_files_with_matching_keys(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "é 100%"
    for part in range(12):
        source = append_rows(
            source,
            image_files=[(f"/{n}", at(0), b"%d" % n) for n in range(part, 24_000, 12)],
        )
    ids = [n for n in range(24_000) if n % 12 < 3]
    keys_df = create_df(
        spark,
        [(None,), ("/absent",), *((f"/{n}",) for n in 2 * ids)],
        "file_path string",
    )
    expected = sorted((f"/{n}", b"%d" % n) for n in ids)

    def lookup_images(keys) -> list[tuple]:
        return collect_sorted_tuples(
            tables.lookup_rows(spark, source, "image_files", keys),
            "file_path",
            "content",
        )

    with monkeypatch.context() as patch:
        patch.setattr(tables, "CHOSEN_FILES", 2)
        assert lookup_images(keys_df) == expected
    # Corrupt the content column in files with no matching key, so any job that reads it fails.
    for path in Path(source).glob("*/*.parquet"):
        if int(pq.read_table(path)["content"][0].as_py()) >= 3:
            column = pq.read_metadata(path).row_group(0).column(2)
            with path.open("r+b") as file:
                file.seek(column.dictionary_page_offset or column.data_page_offset)
                file.write(b"\xff" * column.total_compressed_size)
    assert len(ids) > upserts.PUSHED_KEYS and lookup_images(keys_df) == expected
    assert (
        lookup_images(["/13"]) == [("/13", b"13")]
        and lookup_images(["/absent"]) == lookup_images([]) == []
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lookup_images(["/5"])


def test_audit_and_reingestion_do_not_read_image_content(spark, tmp_path, store):
    source = append_rows(
        tmp_path / "in", image_files=[("/a", at(0), b"abc")], images=[], image_cells=[]
    )
    store.files.take_in(source)
    # Corrupt the data files, so any job that reads image content fails.
    for part in Path(store.files.log.path).glob("*/*.parquet"):
        part.write_bytes(b"spoilt")
    store.files.take_in(store.as_source(source))
    assert collect_sorted_tuples(audit_image_store(spark, store.as_source(source))) == [
        ("/a", "orphan_file", 0, 3)
    ]


def test_large_images_are_written_to_separate_row_groups(spark, store):
    store.files.upsert(
        create_df(
            spark,
            [(str(n), at(0), os.urandom(40_000)) for n in range(5)],
            TABLE_SCHEMAS["image_files"],
        )
    )
    parts = Path(store.files.log.path).glob("*/*.parquet")
    assert sum(pq.ParquetFile(part).num_row_groups for part in parts) == 5


def test_current_centres_scan_cost_is_independent_of_history_length(spark, store):
    publish(store, 0, "o", keyword="owl")
    publish(store, 1, "a", "b")
    baseline_scanned_rows = count_scanned_rows(
        read_recent_batches(spark, store.as_source())
    )
    for commit_no in range(2, 200):
        (
            commit_dir := Path(store.clusters.log.path)
            / f"{commit_no:08}-0-{commit_no:012}"
        ).mkdir()
        pq.write_table(
            to_arrow_table(
                [make_cluster_row("cat", 1, commit_no, "x")],
                TABLE_SCHEMAS["batch_clusters"],
            ),
            commit_dir / "part.parquet",
        )
        (commit_dir / commits.SUCCESS_MARKER).touch()
    publish(store, 200, "y", "z")
    assert (
        count_scanned_rows(read_recent_batches(spark, store.as_source()))
        == baseline_scanned_rows
        == 3
    )
    assert collect_sorted_tuples(
        read_recent_batches(spark, store.as_source()), "nearest_point"
    ) == [("o",), ("y",), ("z",)]
    assert store.clusters.read().count() == 203


def test_batch_is_visible_when_writer_fails_right_after_commit(spark, tmp_path, store):
    publish(store, 0, "a")
    publish(store, 1, "b")
    with stopping(lambda path: path.endswith("/clusters")), pytest.raises(Stopped):
        publish(store, 2, "c")
    assert collect_sorted_tuples(
        current_clusters(store.clusters.read_recent()), "nearest_point"
    ) == [("c",)]
    source = append_rows(
        tmp_path / "in", images=[make_image_row("c", "cat")], speed_writes=[]
    )
    snapshot_feed.stream_snapshot_feed(spark, store.as_source(source), store.root)
    assert collect_sorted_tuples(store.speed.state(), "member_id") == [("c",)]


@pytest.mark.parametrize(
    "job",
    [
        snapshot_feed.stream_snapshot_feed,
        history.stream_snapshot_override,
        speed.stream_speed_clusters,
    ],
)
def test_streams_ignore_uncommitted_batch(spark, tmp_path, store, job):
    images = [make_image_row(image_id, "cat") for image_id in "abc"]
    source = append_rows(
        tmp_path / "in", images=images, speed_writes=[], feature_events=[]
    )
    publish(store, 1, "a", "b", "c")
    (commit_dir := Path(store.clusters.log.path) / "00000001-0-0123456789ab").mkdir()
    pq.write_table(
        to_arrow_table(
            [make_cluster_row("cat", 1, 2, "a")], TABLE_SCHEMAS["batch_clusters"]
        ),
        commit_dir / "part.parquet",
    )
    result_df = job(spark, store.as_source(source), store.root, Pace(files_per_batch=1))
    for df in (result_df, store.speed.log.read()):
        assert collect_sorted_tuples(df, "batch_version") == [(version(1),)] * 3


def test_speed_layer_reads_only_new_commits(spark, tmp_path, store):
    layer = speed.SpeedLayer(
        store,
        store.as_source(
            append_rows(tmp_path / "in", images=[make_image_row("c", "cat")])
        ),
    )
    for hours, member in enumerate("ab"):
        publish(store, hours, member)
    layer.load_batches()
    # Corrupt the commits already processed, so any job that rereads them fails.
    for part in Path(store.clusters.log.path).glob("*/*.parquet"):
        part.write_bytes(b"spoilt")
    layer.load_batches()
    publish(store, 2, "c")
    layer.load_batches()
    assert (
        collect_sorted_tuples(store.speed.state(), "member_id") == [("c",)]
        and len(store.speed.log.commits()) == 2
    )


def test_date_partitioned_table_prunes_earlier_partitions_and_commits(spark, store):
    table = store.dated_table(
        "log", struct_schema(keyword=STRING, time=LONG), ["keyword", "time"], "time"
    )
    table.compact_after = 4
    for day in range(6):
        hourly_rows = [("cat", version(24 * day + hour)) for hour in range(24)]
        table.revise(create_df(spark, hourly_rows, "keyword string, time long"), day)
    for day, expected_count in [(5, 24), (3, 72), (0, 144)]:
        assert (
            count_scanned_rows(table.read_since(version(24 * day), ["cat"]))
            == expected_count
        )


def test_new_batch_replays_only_events_since_previous_batch(
    spark, tmp_path, store, monkeypatch
):
    source = append_rows(tmp_path / "in", images=[])
    replay_starts = []
    append_rows(
        source,
        batch_clusters=[make_cluster_row("cat", 1, 24 * day, "x") for day in range(30)],
    )
    append_rows(
        source,
        feature_events=[event(f"e{hour}", "cat", hour, 1) for hour in range(24 * 30)],
    )
    history.stream_snapshot_override(spark, source, store.root)
    read_since = upserts.DatePartitionedTable.read_since

    def spy_read_since(table, start, *args):
        replay_starts.append(start)
        return read_since(table, start, *args)

    monkeypatch.setattr(upserts.DatePartitionedTable, "read_since", spy_read_since)
    append_rows(source, batch_clusters=[make_cluster_row("cat", 1, 24 * 30 - 4, "x")])
    counts = collect_sorted_tuples(
        history.stream_snapshot_override(spark, source, store.root),
        "batch_version",
        "event_count",
    )
    assert [count for _, count in counts] == [24] * 29 + [20, 4]
    assert min(replay_starts) == version(24 * 29)
    assert store.log("history/states").read_latest().count() == 2


def test_stream_output_ignores_uncommitted_files_and_replayed_micro_batches(
    spark, store
):
    output = store.stream_output("grown")
    for batch_id in [*range(2, 11), 10, 3]:
        output.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    pq.write_table(
        pa.table({"id": [99]}), f"{output.path}/part-of-a-stopped-write.parquet"
    )
    assert collect_sorted_tuples(output.read()) == [(i,) for i in range(2, 11)]
    assert [path.name for path in Path(output.path).iterdir() if path.is_dir()] == [
        "_spark_metadata"
    ]


def test_stream_output_backfills_only_batch_ids_since_last_micro_batch(
    spark, store, monkeypatch
):
    output = store.stream_output("grown")
    df = spark.range(1, numPartitions=1)
    limit_calls = []
    output.append(df, 9)
    monkeypatch.setattr(
        df, "limit", lambda count: limit_calls.append(count) or spark.range(count)
    )
    output.append(df, 12)
    assert len(limit_calls) == 2 and output.read().count() == 2


def test_run_deletes_its_superseded_commits_across_store_instances(
    spark, out, configure, monkeypatch
):
    configure({RETENTION_SECONDS: 0})
    monkeypatch.setattr(upserts.UpsertTable, "compact_after", 3)
    for hours in range(4):
        writes_df = create_df(
            spark,
            [make_speed_write_row("a", 0, hours, 0, [], [], "x")],
            TABLE_SCHEMAS["speed_writes"],
        )
        Store(spark, out).speed.upsert(writes_df)
        Store(spark, out).publish("report", spark.range(hours, numPartitions=1))
    assert [len(os.listdir(f"{out}/{name}")) for name in ("speed", "report")] == [2, 1]


def test_previous_run_commits_expire_by_marker_age_and_are_listed_not_deleted(
    spark, store, start_another_run, capsys
):
    for size in (1, 2):
        store.publish("results/report", spark.range(size, numPartitions=1))
    (
        uncommitted_dir := Path(store.path("results/report/00000002-0-0123456789ab"))
    ).mkdir()
    (superseded_dir,) = local(
        commit.path for commit in store.log("results/report").superseded()
    )
    start_another_run()
    assert store.expired() == []
    for path in (superseded_dir / commits.SUPERSEDED_MARKER, uncommitted_dir):
        os.utime(path, (0, 1))
    store.retire()
    assert main(["expired", store.root]) == 0
    assert (
        local(capsys.readouterr().out.split()) == {superseded_dir, uncommitted_dir}
        and superseded_dir.exists()
    )


def test_export_recovers_from_failure_and_replaces_previous_exports(
    spark, tmp_path, store, start_another_run
):
    def export(value: int) -> None:
        source = append_rows(
            tmp_path / str(value), images=[make_image_row("a", "cat", value)]
        )
        point_files.export_keyword_point_files(spark, source, store.root)

    def read_exported_values() -> list[tuple]:
        return collect_sorted_tuples(
            store.point_files("keyword_points").read(), "left(line, 1)"
        )

    export(1)
    for fail_after, value, expected in [("/names", 2, "1"), ("/lines", 3, "3")]:
        with stopping(lambda path: path.endswith(fail_after)), pytest.raises(Stopped):
            export(value)
        assert read_exported_values() == [(expected,)]
    export(4)
    assert sorted(os.listdir(store.path("keyword_points"))) == ["lines", "names"]
    start_another_run()
    export(5)
    assert collect_sorted_tuples(
        read_point_folder(spark, store.path("keyword_points/lines")), "left(line, 1)"
    ) == [("5",)]
    assert len(store.log("keyword_points/earlier").superseded()) == 1


@pytest.fixture
def history_tables(tmp_path):
    return append_rows(
        tmp_path / "in",
        batch_clusters=[
            make_cluster_row("cat", 1, 0, "dead"),
            make_cluster_row("cat", 2, 1, "a"),
            make_cluster_row("owl", 1, 0, "nowhere"),
        ],
        speed_writes=[
            make_speed_write_row("cat", 0, hours, 0, [], [], member)
            for hours, member in enumerate(["dead", "a"])
        ],
        images=[
            make_image_row("a", "cat", 1, path="/dead"),
            make_image_row("b", "cat", 2, path="/kept"),
        ],
        image_cells=[
            cell("a", "image_path", 1, "/dead too"),
            cell("a", "image_path", 2, "/new"),
        ],
        image_files=[
            (path, at(0), path.encode())
            for path in ("/dead", "/dead too", "/kept", "/new")
        ],
    )


def test_reclaim_removes_obsolete_rows_from_disk_and_is_idempotent(
    spark, history_tables, store
):
    retained_rows = collect_sorted_tuples(
        reclaim_store_space(spark, history_tables, store.root)
    )
    stored_files = list_files_recursively(store.root)
    assert not any(
        "dead" in str(pq.read_table(path).to_pylist())
        for path in stored_files
        if path.suffix == ".parquet"
    )
    assert collect_sorted_tuples(store.images.read_matching(["a"])) == [
        ("a", "cat", "/new", encoded(descriptor(1)), at(2))
    ]
    for source in (history_tables, {}):
        assert (
            collect_sorted_tuples(reclaim_store_space(spark, source, store.root))
            == retained_rows
        )
        assert (
            list_files_recursively(store.root) == stored_files and store.expired() == []
        )


def test_obsolete_rows_from_previous_runs_remain_only_in_expired_paths(
    spark, history_tables, store, configure, start_another_run
):
    configure({RETENTION_SECONDS: 0})
    reclaim_store_space(spark, history_tables, store.root)
    previous_files = list_files_recursively(store.root)
    start_another_run()
    append_rows(history_tables, image_cells=[cell("b", "image_path", 5, "/new")])
    append_rows(history_tables, batch_clusters=[make_cluster_row("owl", 1, 5, "b")])
    retained_rows = collect_sorted_tuples(
        reclaim_store_space(spark, history_tables, store.root).filter(
            "table_name = 'files'"
        ),
        "row_key",
    )
    assert retained_rows == [("/new",)] and previous_files <= list_files_recursively(
        store.root
    )
    expired_paths = local(store.expired())
    live_files = [
        path
        for path in Path(store.root).rglob("*.parquet")
        if expired_paths.isdisjoint(path.parents)
    ]
    assert not any(
        value in str(pq.read_table(path).to_pylist())
        for path in live_files
        for value in ("/kept", "nowhere")
    )


def test_rewrites_only_packs_above_obsolete_row_threshold(spark, store, configure):
    for pack in "abc":
        files = [(f"/{pack}{i}", at(0), os.urandom(3000)) for i in range(10)]
        store.files.upsert(create_df(spark, files, TABLE_SCHEMAS["image_files"]))
    referenced_paths = [
        f"/{pack}{i}"
        for pack, count in {"a": 10, "b": 9, "c": 5}.items()
        for i in range(count)
    ]
    store.images.upsert(
        images_to_timestamped_rows(
            create_df(
                spark,
                [make_image_row(path, "cat", path=path) for path in referenced_paths],
                TABLE_SCHEMAS["images"],
            )
        )
    )
    expected = collect_sorted_tuples(
        store.files.read().filter(F.col("file_path").isin(referenced_paths))
    )
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    store.files.keep_only(store.images, spare_share=0.2)
    assert [commit.number for commit in store.files.log.commits()] == [0, 1, 3]
    assert collect_sorted_tuples(store.files.read()) == expected
