"""Check that store maintenance avoids redundant scans. All rows and images are synthetic."""

import pytest

from tests.support.building import (
    at,
    cell,
    make_cluster_row,
    create_df,
    make_image_row,
    collect_sorted_tuples,
)
from tests.support.running import RowCounter
from vitrine.schemas import TABLE_SCHEMAS
from vitrine.sinks.store import Store


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


def watch(monkeypatch, spark, target, method_name: str) -> RowCounter:
    counter = RowCounter(spark)
    original_method = getattr(target, method_name)
    monkeypatch.setattr(
        target, method_name, lambda *args: counter.watch(original_method(*args))
    )
    return counter


def load_images(store: Store, rows: list) -> None:
    store.images.take_in(create_df(store.spark, rows, TABLE_SCHEMAS["images"]))


def read_paths_after_writes(store: Store, cells: list) -> list[tuple]:
    store.images.take_in_cells(
        create_df(store.spark, cells, TABLE_SCHEMAS["image_cells"])
    )
    store.images.compact()
    return collect_sorted_tuples(store.images.read(), "id", "image_path")


@pytest.mark.parametrize("loads, passes", [(1, 1), (2, 0)])
def test_cell_change_detection_is_skipped_when_table_already_needs_merge(
    spark, store, monkeypatch, loads, passes
):
    for hours in range(loads):
        load_images(
            store,
            [
                make_image_row(image_id, "cat", path="/old", hours=hours)
                for image_id in "abc"
            ],
        )
    cells = [
        cell("a", "image_path", 5, "/new"),
        cell("b", "image_path", -5, "/outdated"),
    ]
    with monkeypatch.context() as patch:
        rows_read = watch(patch, spark, store.images, "unmerged")
        store.images.take_in_cells(
            create_df(spark, cells, TABLE_SCHEMAS["image_cells"])
        )
    assert rows_read.total.value == 3 * passes
    assert collect_sorted_tuples(store.images.read(), "id", "image_path") == [
        ("a", "/new"),
        ("b", "/old"),
        ("c", "/old"),
    ]


@pytest.mark.parametrize("hours", [1, 9])
def test_edge_case_cells_produce_same_rows_with_or_without_change_detection(
    store, hours
):
    load_images(
        store,
        [
            make_image_row(image_id, "cat", path="/old", hours=2 * (image_id == "b"))
            for image_id in "abb"
        ],
    )
    cells = [
        *[cell("a", "image_path", hours, "/new")] * 2,
        cell(None, "image_path", hours, "/no key"),
        cell("no value", "image_path", hours, None),
        cell("bare", "id", hours, "bare"),
        ("no time", "data", "id", None, "no time"),
        ("undated", "data", "image_path", None, "/undated"),
    ]
    assert read_paths_after_writes(store, cells) == [
        ("a", "/new"),
        ("b", "/old"),
        ("bare", None),
        ("undated", "/undated"),
    ]


@pytest.mark.parametrize(
    "cells",
    [[], [cell("a", "image_path", -1, "/outdated"), cell(None, "id", 9, "no key")]],
)
def test_noop_cells_leave_initial_load_unchanged(store, cells):
    load_images(store, [make_image_row("a", "cat", path="/old")] * 2)
    commits_before = store.images.log.commits()
    assert read_paths_after_writes(store, cells) == [("a", "/old")] * 2
    assert store.images.log.commits() == commits_before


def test_cells_populate_table_after_empty_initial_load(store):
    load_images(store, [])
    assert read_paths_after_writes(store, [cell("a", "image_path", 1, "/new")]) == [
        ("a", "/new")
    ]


def store_files(store: Store, paths: list) -> None:
    store.files.upsert(
        create_df(
            store.spark,
            [(path, at(0), b"picture") for path in paths],
            TABLE_SCHEMAS["image_files"],
        )
    )


def test_repacking_lists_only_new_pack_entries_once(spark, store, monkeypatch):
    load_images(store, [make_image_row(path, "cat", path=path) for path in "abc"])
    store_files(store, list("abcde"))
    entries_read = watch(monkeypatch, spark, store.files, "_entries")
    store.files.keep_only(store.images)
    assert entries_read.total.value == 3
    assert collect_sorted_tuples(store.files.read(), "file_path") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_index_without_stale_entries_is_scanned_twice_and_not_modified(
    spark, store, monkeypatch
):
    load_images(store, [make_image_row(path, "cat", path=path) for path in "abc"])
    store_files(store, list("abc"))
    commits_before = store.files.index.log.commits()
    rows_read = watch(monkeypatch, spark, store.files.index, "unmerged")
    store.files.keep_only(store.images)
    assert rows_read.total.value == 2 * 3
    assert store.files.index.log.commits() == commits_before


def test_stale_rows_removed_from_index_still_trigger_repacking(store):
    load_images(store, [make_image_row(path, "cat", path=path) for path in "abc"])
    store_files(store, ["a", "a", "b", "c", "unnamed", None])
    commits_before = store.files.log.commits()
    store.files.keep_only(store.images, spare_share=0.6)
    assert store.files.log.commits() == commits_before
    assert collect_sorted_tuples(store.files.listing(), "file_path") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    store.files.keep_only(store.images)
    assert collect_sorted_tuples(store.files.log.read(), "file_path") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_empty_pack_is_dropped(store):
    store_files(store, [])
    store.files.keep_only(store.images)
    assert (
        store.files.log.commits() == []
        and collect_sorted_tuples(store.files.read()) == []
    )


def test_clusters_without_history_are_scanned_once_and_not_modified(
    spark, store, monkeypatch
):
    rows = [
        *[make_cluster_row("cat", 1, 0, "a")] * 2,
        make_cluster_row("owl", 1, 5, "b"),
        ("fox", 1, None, b"", "c"),
    ]
    store.clusters.take_in(create_df(spark, rows, TABLE_SCHEMAS["batch_clusters"]))
    commits_before = store.clusters.log.commits()
    rows_read = watch(monkeypatch, spark, store.clusters.log, "read")
    store.clusters.forget_history()
    assert rows_read.total.value == len(rows)
    assert store.clusters.log.commits() == commits_before


@pytest.mark.parametrize(
    "keyword, earlier_version", [("cat", 1), (None, 1), ("cat", None)]
)
def test_history_cleanup_handles_null_keyword_or_version(
    spark, store, keyword, earlier_version
):
    rows = [(keyword, 1, earlier_version, b"", "dead"), (keyword, 1, 2, b"", "live")]
    store.clusters.take_in(create_df(spark, rows, TABLE_SCHEMAS["batch_clusters"]))
    store.clusters.forget_history()
    assert collect_sorted_tuples(store.clusters.read(), "nearest_point") == [("live",)]
