"""Test rerunning jobs on changed input, reusing the output directory of a completed or interrupted run."""

import os

import pytest

from tests.support.building import (
    append_rows,
    at,
    cell,
    make_cluster_row,
    descriptor,
    encoded,
    event,
    make_image_row,
    make_solid_png,
    make_speed_write_row,
    status,
    collect_sorted_tuples,
    version,
)
from tests.support.running import Stopped, stopping
from vitrine.cli import main
from vitrine.operators.snapshots import current_clusters
from vitrine.plans import (
    batch,
    features,
    photo_import,
    point_files,
    replay,
    serving,
    upkeep,
)
from vitrine.sinks.store import Store
from vitrine.sources.files import read_point_folder
from vitrine.streaming import cycles, descriptors, snapshot_feed
from vitrine.streaming.runner import Pace

BLACK = make_solid_png(0, side=1)
WHITE = make_solid_png(255, side=1)
CAT_IMAGES = [make_image_row(f"c{x}", "cat", x) for x in (0, 1, 10, 20)]


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


def test_interrupted_batch_resumes_with_current_images(spark, tmp_path, store):
    original_source = append_rows(
        tmp_path / "before",
        images=[
            *CAT_IMAGES,
            make_image_row("o", "owl", 3),
            make_image_row("g", "gone", 3),
        ],
    )
    with stopping(lambda path: path.endswith("/finished")), pytest.raises(Stopped):
        batch.batch_cluster_images(spark, original_source, store.root)

    cat_images = [
        *CAT_IMAGES[:3],
        make_image_row("c20", "cat", 30),
        make_image_row("c31", "cat", 31),
    ]
    updated_source = append_rows(
        tmp_path / "after",
        images=[
            *cat_images,
            make_image_row("o", "owl", 3),
            make_image_row("d", "dog", 5),
        ],
    )
    clusters = batch.batch_cluster_images(spark, updated_source, store.root)
    expected = [
        ("cat", 0.5, 2, 5),
        ("cat", 10, 1, 5),
        ("cat", 30.5, 2, 5),
        ("dog", 5, 1, 1),
        ("owl", 3, 1, 1),
    ]
    assert (
        collect_sorted_tuples(
            clusters, "keyword", "cluster_center[0]", "cardinality", "image_count"
        )
        == expected
    )
    assignment_counts = (
        store.log("assignments").read_latest().groupBy("keyword", "cluster_id").count()
    )
    assert collect_sorted_tuples(assignment_counts) == collect_sorted_tuples(
        clusters, "keyword", "cluster_id", "cardinality"
    )


def test_rebuild_overwrites_image_table(spark, tmp_path, store):
    content_by_url = {"http://a/black": BLACK, "http://a/white": WHITE}
    media = [(url, 200, content) for url, content in content_by_url.items()]
    source = append_rows(
        tmp_path / "in", tracked_keywords=[("cat",)], remote_media=media
    )
    cycles.cold_start_gallery(
        spark,
        append_rows(source, statuses=[status(1, 0, "cat", *content_by_url)]),
        store.root,
    )
    batch.rebuild_from_image_files(
        spark,
        store.as_source(),
        store.root,
        extractor=lambda pixels: pixels[:, 0, 0, :1],
    )
    expected = [
        ("/images/cat/black", encoded([0])),
        ("/images/cat/white", encoded([255])),
    ]
    assert (
        collect_sorted_tuples(store.images.read(), "image_path", "features") == expected
    )


def test_each_cycle_reclusters_and_replays_all_events(spark, tmp_path, store):
    source = append_rows(
        tmp_path / "in",
        images=CAT_IMAGES[:2],
        image_cells=[],
        feature_events=[event("e", "cat", 0, 3)],
    )
    columns = ("keyword", "image_count", "member_id")
    assert collect_sorted_tuples(
        cycles.batch_speed_serve_cycle(spark, source, store.root, k=1), *columns
    ) == [("cat", 2, "c0")]
    append_rows(source, images=[CAT_IMAGES[2], make_image_row("d", "dog", 5)])
    rerun_df = cycles.batch_speed_serve_cycle(spark, source, store.root, k=1)
    assert collect_sorted_tuples(rerun_df, *columns) == [
        ("cat", 3, "e"),
        ("dog", 1, "d"),
    ]


def test_merge_ingests_only_new_and_changed_source_rows(spark, tmp_path, store):
    cells = [cell("c0", "keyword", 1, "moved")]
    upkeep.merge_image_cells(
        spark,
        append_rows(tmp_path / "before", images=CAT_IMAGES, image_cells=cells),
        store.root,
    )
    images = [
        *CAT_IMAGES[:3],
        make_image_row("c20", "renamed", 20, hours=2),
        make_image_row("d", "dog", 5),
    ]
    merged_df = upkeep.merge_image_cells(
        spark,
        append_rows(tmp_path / "after", images=images, image_cells=cells),
        store.root,
    )
    expected = [
        ("c0", "moved"),
        ("c1", "cat"),
        ("c10", "cat"),
        ("c20", "renamed"),
        ("d", "dog"),
    ]
    assert (
        collect_sorted_tuples(merged_df, "id", "keyword")
        == collect_sorted_tuples(store.images.read(), "id", "keyword")
        == expected
    )
    assert store.images.log.read().count() == len(CAT_IMAGES) + 2 + 2 * len(cells)


def test_warm_start_ingests_new_source_batches(spark, tmp_path, store):
    source = append_rows(
        tmp_path / "in",
        images=CAT_IMAGES,
        batch_clusters=[make_cluster_row("cat", 1, 0, "c0")],
    )
    batch.batch_recluster_warm_start(spark, source, store.root)
    append_rows(
        source,
        images=[make_image_row("d", "dog", 5)],
        batch_clusters=[make_cluster_row("dog", 1, 0, "d")],
    )
    batch.batch_recluster_warm_start(spark, source, store.root)
    assert collect_sorted_tuples(
        current_clusters(store.clusters.read()), "keyword", "cardinality"
    ) == [("cat", 4), ("dog", 1)]
    assert store.clusters.read().count() == 5


def test_backfill_ingests_new_source_rows(spark, tmp_path, store):
    source = append_rows(
        tmp_path / "in", images=CAT_IMAGES[:1], image_files=[("/black", at(0), BLACK)]
    )
    features.backfill_missing_features(spark, source, store.root)
    append_rows(source, images=[("new", "dog", "/black", None, at(0))])
    features.backfill_missing_features(spark, source, store.root)
    expected = [
        ("c0", "cat", encoded(descriptor(0))),
        ("new", "dog", encoded(descriptor(7))),
    ]
    assert (
        collect_sorted_tuples(store.images.read(), "id", "keyword", "features")
        == expected
    )


def test_export_overwrites_previous_output(spark, tmp_path, store):
    for name, images in (
        ("before", CAT_IMAGES),
        ("after", [make_image_row("d", "dog", 5)]),
    ):
        point_files.export_keyword_point_files(
            spark, append_rows(tmp_path / name, images=images), store.root
        )
    assert collect_sorted_tuples(
        read_point_folder(spark, store.path("keyword_points/lines")), "left(line, 7)"
    ) == [("5.0 0.0",)]


@pytest.mark.parametrize("order", [1, -1])
def test_corrupt_latest_file_leaves_no_features_regardless_of_arrival_order(
    spark, tmp_path, store, order
):
    source = append_rows(
        tmp_path / "in", image_files=[("/black", at(0), BLACK), ("/broken", at(0), b"")]
    )
    for path_cell in [
        cell("a", "image_path", 1, "/black"),
        cell("a", "image_path", 2, "/broken"),
    ][::order]:
        append_rows(source, image_cells=[path_cell])
    descriptors.stream_describe_downloads(
        spark, source, store.root, Pace(files_per_batch=1)
    )
    assert store.images.read().isEmpty()


def test_photo_import_upserts_files_without_duplicates(spark, tmp_path, store):
    source = append_rows(
        tmp_path / "in",
        batch_clusters=[
            make_cluster_row("cat", 1, 0, "x", 7),
            make_cluster_row("cat", 2, 0, "x"),
        ],
    )
    folder = tmp_path / "photos"
    (folder / "cat").mkdir(parents=True)

    def run_import(files: dict[str, bytes]) -> list[tuple]:
        for name, content in files.items():
            (folder / name).write_bytes(content)
        assert (
            main(
                [
                    "import_photo_folder",
                    "--data",
                    source,
                    "--photo-folder",
                    str(folder),
                    "--out",
                    store.root,
                ]
            )
            == 0
        )
        joined_df = store.images.read().join(store.assignments.read(), "id", "left")
        return collect_sorted_tuples(
            joined_df, "substr(image_path, 13)", "features IS NOT NULL", "cluster_id"
        )

    initial_files = {
        "cat/_a": BLACK,
        "cat/b": BLACK,
        "cat/c": BLACK,
        "cat/empty": b"",
        "loose": BLACK,
    }
    assert run_import(initial_files) == [
        ("_a", True, 1),
        ("b", True, 1),
        ("c", True, 1),
    ]
    expected_rejected = [
        ("/images/cat/empty", "undecodable"),
        ("/images/loose", "no_keyword"),
    ]
    assert collect_sorted_tuples(store.rejected("photos").read()) == expected_rejected

    changed_files = {"cat/b": WHITE, "cat/c": BLACK[:-1], "cat/d": WHITE}
    assert run_import(changed_files) == [
        ("_a", True, 1),
        ("b", True, 2),
        ("c", False, None),
        ("d", True, 2),
    ]
    assert store.files.log.read().count() == 5
    assert (
        serving.first_value(store.files.read_matching(["/images/cat/b"]), "content")
        == WHITE
    )
    assert (
        store.log(f"results/{photo_import.import_photo_folder.__name__}")
        .read_latest()
        .count()
        == 6
    )

    # Files with unchanged size and mtime are skipped, so this simulated corruption is not detected.
    original_stat = (folder / "cat/_a").stat()
    (folder / "cat/_a").write_bytes(bytes(original_stat.st_size))
    os.utime(
        folder / "cat/_a", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert run_import({"cat/d": BLACK}) == [
        ("_a", True, 1),
        ("b", True, 2),
        ("c", False, None),
        ("d", True, 1),
    ]
    assert [
        table.log.read_latest().count() for table in (store.assignments, store.files)
    ] == [1, 1]

    append_rows(source, batch_clusters=[make_cluster_row("cat", 4, 1, "x")])
    assert run_import({}) == [
        ("_a", True, 4),
        ("b", True, 4),
        ("c", False, None),
        ("d", True, 4),
    ]


def test_serving_history_point_in_time_lookup_reflects_late_event(
    spark, tmp_path, store
):
    source = append_rows(
        tmp_path / "in",
        images=[make_image_row("first", "cat", 5, path="/black")],
        image_cells=[cell("late", "image_path", 3, "/white")],
        image_files=[("/black", at(0), BLACK), ("/white", at(0), WHITE)],
        batch_clusters=[
            make_cluster_row("cat", 1, 1, "first"),
            make_cluster_row("cat", 1, 5, "gone"),
        ],
        image_requests=[(1, at(4), "cat", 0)],
        feature_events=[],
    )

    def run() -> list[bytes | None]:
        replay.replay_serving_history(spark, source, store.root)
        return [
            replay.picture_shown_at(spark, store.root, "cat", 0, at(hours))
            for hours in (0, 1, 2, 3, 5)
        ]

    assert run() == [None, BLACK, BLACK, BLACK, None]
    append_rows(source, feature_events=[event("late", "cat", 2, 1)] * 2)
    assert run() == [None, BLACK, None, WHITE, None]
    assert collect_sorted_tuples(
        store.log("replayed_responses").read_latest(), "content"
    ) == [(WHITE,)]


def test_snapshot_feed_handles_partial_out_of_order_and_duplicate_batches(
    spark, tmp_path, store
):
    writes = [
        make_speed_write_row("cat", index, 0, 0, [], [], "old") for index in range(3)
    ]
    source = append_rows(tmp_path / "in", images=CAT_IMAGES, speed_writes=writes)

    def run(*clusters: tuple) -> list[tuple]:
        snapshot_feed.stream_snapshot_feed(
            spark, append_rows(source, batch_clusters=clusters), store.root
        )
        return collect_sorted_tuples(
            store.speed.state(), "cluster_index", "batch_version", "member_id"
        )

    full_snapshot = [(0, version(5), "c0"), (1, version(5), "c1")]
    assert run(make_cluster_row("cat", 2, 5, "c1")) == [(0, version(5), "c1")]
    assert run(make_cluster_row("cat", 1, 5, "c0")) == full_snapshot
    rows_before = collect_sorted_tuples(store.speed.read())
    assert (
        run(make_cluster_row("cat", 1, 3, "c10"), make_cluster_row("cat", 2, 5, "c1"))
        == full_snapshot
    )
    assert collect_sorted_tuples(store.speed.read()) == rows_before


def test_snapshot_feed_consumes_batches_from_same_store(spark, tmp_path, store):
    source = append_rows(tmp_path / "in", images=CAT_IMAGES[:1], speed_writes=[])
    batch.batch_cluster_images(spark, source, store.root)
    snapshot_feed.stream_snapshot_feed(spark, store.as_source(source), store.root)
    assert collect_sorted_tuples(store.speed.state(), "member_id") == [("c0",)]
