"""Tests for the tables and files that batch and serving jobs write in addition to their return value."""

import bz2
import gzip
import logging
from pathlib import Path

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
    packed,
    make_solid_png,
    make_speed_write_row,
    collect_sorted_tuples,
    version,
)
from vitrine.cli import main
from vitrine.operators.snapshots import current_clusters
from vitrine.plans import (
    batch,
    features,
    incremental,
    point_files,
    serving,
    steps,
    variants,
)
from vitrine.sinks.store import Store
from vitrine.sources.files import read_point_folder

RED = make_solid_png(255, 0, 0)
FAR_FUTURE = 10**6


@pytest.fixture
def source(tmp_path):
    return append_rows(
        tmp_path / "tables",
        images=[
            *(
                make_image_row(f"c{x}", "cat", x, path="/images/cat/red")
                for x in (0, 1, 10, 20)
            ),
            make_image_row("d", "dog", 5),
            make_image_row("lost", None, 5),
            ("waiting", "cat", "/images/cat/red", None, at(FAR_FUTURE)),
            ("garbled", "cat", "/images/cat/broken", "???", at(0)),
        ],
        image_files=[
            ("/images/cat/red", at(0), RED),
            ("/images/cat/broken", at(0), RED[:40]),
        ],
        image_cells=[
            cell("d", "features", 1, encoded(descriptor(6))),
            cell("c0", "image_path", 1, "/moved"),
        ],
        batch_clusters=[
            make_cluster_row("cat", 1, 0, "c0", 0.5),
            make_cluster_row("cat", 2, 0, "c10", 9),
            make_cluster_row("owl", 1, FAR_FUTURE, "o"),
        ],
        speed_writes=[
            make_speed_write_row("cat", 0, 0, 0, [], [], "c0"),
            make_speed_write_row("cat", 1, 0, 0, [], [], "gone"),
        ],
        image_requests=[(1, at(0), "cat", 0), (2, at(0), "cat", 1)],
    )


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


def read_point_lines(store: Store, name: str) -> list[tuple]:
    return collect_sorted_tuples(store.point_files(name).read())


def test_batch_layer_writes_clusters_assignments_and_rejected_rows(
    spark, source, store
):
    for _ in range(2):
        batch.batch_cluster_images(spark, source, store.root)
    assert store.clusters.read().select("batch_version").distinct().count() == 2
    current_df = current_clusters(store.clusters.read())
    assert collect_sorted_tuples(current_df, "nearest_point", "cardinality") == [
        ("c0", 2),
        ("c10", 1),
        ("c20", 1),
        ("d", 1),
    ]
    assignments_df = (
        store.log("assignments")
        .read_latest()
        .join(current_df, ["keyword", "cluster_id", "batch_version"])
    )
    assert dict(collect_sorted_tuples(assignments_df, "id", "nearest_point")) == {
        "c1": "c0"
    } | {i: i for i in ("c0", "c10", "c20", "d")}
    rejected_df = store.rejected("images").read_latest()
    assert collect_sorted_tuples(rejected_df, "id", "reason") == [
        ("garbled", "not_base64"),
        ("lost", "no_keyword"),
    ]


def test_warm_start_publishes_highest_version_and_preserves_other_keywords(
    spark, source, store
):
    batch.batch_recluster_warm_start(spark, source, store.root)
    current_df = current_clusters(store.clusters.read())
    assert collect_sorted_tuples(
        current_df, "keyword", "batch_version", "cluster_id", "cluster_center"
    ) == [
        ("cat", version(FAR_FUTURE) + 1, 1, packed(descriptor(0.5))),
        ("cat", version(FAR_FUTURE) + 1, 2, packed(descriptor(15))),
        ("owl", version(FAR_FUTURE), 1, packed(descriptor())),
    ]


def test_reclusters_only_changed_keywords(spark, source, store):
    batch.recluster_changed_keywords(spark, source, store.root)
    assert collect_sorted_tuples(
        store.clusters.read(), "keyword", "cluster_center"
    ) == [("dog", packed(descriptor(6)))]
    paths_by_id = dict(collect_sorted_tuples(store.images.read(), "id", "image_path"))
    assert len(paths_by_id) == 8 and paths_by_id["c0"] == "/moved"


def test_rebuilt_clusters_reference_rebuilt_image_table(spark, source, store):
    batch.rebuild_from_image_files(spark, source, store.root)
    ((image_id, *row),) = collect_sorted_tuples(store.images.read().drop("updated_at"))
    assert row == [
        "cat",
        "/images/cat/red",
        encoded([7.0 * (bin_index % 16 == 8) for bin_index in range(144)]),
    ]
    assert collect_sorted_tuples(store.clusters.read(), "nearest_point") == [
        (image_id,)
    ]
    assert collect_sorted_tuples(store.rejected("pictures").read(), "file_path") == [
        ("/images/cat/broken",)
    ]


def test_publishes_best_restart(spark, source, store):
    runs_df = variants.best_of_restarts(spark, source, store.root, k=2)
    best_centres = [
        (key, packed(centre))
        for key, centre in collect_sorted_tuples(
            runs_df.filter("is_best"), "keyword", "explode(centres)"
        )
    ]
    assert collect_sorted_tuples(
        store.clusters.read(), "keyword", "cluster_center"
    ) == sorted(best_centres)


def test_poor_sample_fit_is_logged_and_refined(spark, tmp_path, store):
    images = [
        make_image_row("a", "cat", 0),
        make_image_row("b", "cat", 6),
        make_image_row("d", "dog", 5),
    ]
    models_df = variants.approx_sampled_clustering(
        spark, append_rows(tmp_path, images=images), store.root, sample_size=1
    )
    expected = [("cat", 1, 3, [2], 18), ("dog", 1, 5, [1], 0)]
    assert (
        collect_sorted_tuples(
            models_df,
            "keyword",
            "sample_size",
            "centres[0][0]",
            "cardinalities",
            "cost",
        )
        == expected
    )
    assert collect_sorted_tuples(store.log("poor_samples").read()) == [("cat", 36, 18)]


def test_single_iteration_writes_assignments_and_centres_and_logs_convergence(
    spark, source, store, caplog
):
    with caplog.at_level(logging.INFO, "vitrine"):
        steps.kmeans_single_round(spark, source, store.root)
    assert "1 of 2 centres have settled" in caplog.text
    assert collect_sorted_tuples(store.log("convergence").read()) == [("cat", 2, 1)]
    assert (
        store.log("assigned_points").read().count(),
        store.log("new_centres").read().count(),
    ) == (4, 2)


def test_seeding_respects_k_and_factors(spark, source, store):
    steps.seed_keyword_centres(spark, source, store.root, k=2, factors=(0.1,))
    assert collect_sorted_tuples(store.log("starting_centres").read(), "id") == [
        ("c0",),
        ("c10",),
        ("d",),
    ]


def test_backfill_updates_only_missing_features(spark, source, store):
    features.backfill_missing_features(spark, source, store.root)
    original_df = spark.read.parquet(f"{source}/images.parquet")
    changed_df = store.images.read().exceptAll(original_df)
    assert collect_sorted_tuples(
        changed_df, "id", "keyword", "image_path", "length(features)"
    ) == [("waiting", "cat", "/images/cat/red", 1536)]
    assert store.images.read().count() == original_df.count()


def test_import_writes_valid_rows_and_quarantines_invalid_rows(spark, source, store):
    features.import_feature_vectors(spark, source, store.root)
    assert store.log("features").read().count() == 5
    assert collect_sorted_tuples(store.rejected("features").read(), "outcome") == [
        ("missing",),
        ("no_keyword",),
        ("not_base64",),
    ]


def test_serving_outputs_image_content(spark, source, store):
    serving.serve_gallery(spark, source, store.root)
    serving.serve_image_requests(spark, source, store.root)
    tiles = collect_sorted_tuples(
        store.log("gallery").read(), "keyword", "cluster_index", "content"
    )
    assert tiles == [("cat", 0, RED), ("cat", 1, None), ("owl", 0, None)]
    assert collect_sorted_tuples(
        store.log("responses").read(), "http_status", "content"
    ) == [(200, RED), (404, None)]
    assert [
        serving.cluster_picture(spark, source, "cat", index) for index in range(3)
    ] == [RED, None, None]


def test_incremental_update_recomputes_only_from_late_event_date(spark, source, store):
    def append_and_update(*events) -> tuple[float, int]:
        append_rows(source, feature_events=events)
        centres_df = incremental.incremental_centre_updates(spark, source, store.root)
        daily_snapshots = list(Path(store.path("daily_centres")).iterdir())
        return centres_df.filter("keyword = 'owl'").first().cluster_center[0], len(
            daily_snapshots
        )

    assert append_and_update(event("a", "owl", 0, 4), event("b", "owl", 24, 8)) == (
        4,
        2,
    )
    assert append_and_update(event("c", "owl", 48, 8)) == (5, 3)
    assert append_and_update(event("late", "owl", 25, 10)) == (6, 5)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "a b+%.txt": [f"{n} {n}\r;x" * (n % 3) for n in range(200)],
        "deep/a": ["1 2", ""],
        "z": ["3 4"],
    }
    files = {"_b": ["5 6\r", "", "7 8"], **files}
    (tmp_path / "deep").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert collect_sorted_tuples(read_point_folder(spark, str(tmp_path))) == expected
    assert collect_sorted_tuples(read_point_folder(spark, str(tmp_path / "z"))) == [
        ("z", 1, "3 4")
    ]


def test_point_reader_handles_special_filenames_long_lines_and_compression(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 7})
    lines = ["123456", "", "1 2", "9" * 9000, "", "last"]
    text = "\n".join(lines).encode()
    files = {
        "a:b": text,
        "c.bz2": bz2.compress(text),
        "d.gz": gzip.compress(text),
        "gz": text,
    }
    for name, content in (files | {"empty": b""}).items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (name, line_no, line) for name in files for line_no, line in enumerate(lines, 1)
    ]
    assert collect_sorted_tuples(read_point_folder(spark, str(tmp_path))) == expected


def test_parses_utf16_file_and_counts_malformed_lines(spark, tmp_path, caplog):
    (tmp_path / "points").write_text("1 2.5;tag\nx y\n3", encoding="utf-16-be")
    with caplog.at_level(logging.INFO, "vitrine"):
        parsed_df = point_files.parse_point_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(parsed_df, "line_no", "point", "tag") == [
        (1, [1, 2.5], "tag"),
        (2, None, None),
        (3, [3], None),
    ]
    assert "1 rows set aside" in caplog.text


def test_cli_clusters_point_files(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text("0 0\n0 2\nx y\n")
    (tmp_path / "in" / "b").write_text("90 90\n")
    assert (
        main(
            [
                "cluster_point_folder",
                "trial",
                str(tmp_path / "in"),
                "--out",
                out,
                "--k",
                "2",
                "--pooled",
            ]
        )
        == 0
    )
    store = Store(spark, f"{out}/trial")
    assert read_point_lines(store, "centres") == [
        ("trial", "0.0 1.0;"),
        ("trial", "90.0 90.0;"),
    ]
    assert [line for _, line in read_point_lines(store, "tagged_points")] == [
        "0.0 0.0;0",
        "0.0 2.0;0",
        "90.0 90.0;1",
    ]
    assert collect_sorted_tuples(store.rejected("lines").read(), "line") == [("x y",)]


def test_centroid_file_repair_preserves_line_order(spark, tmp_path, store):
    source = append_rows(
        tmp_path,
        centroid_lines=[("f", 1, "9 9;"), ("f", 2, "0 0;fixup"), ("f", 3, "1 1;2 2")],
        point_lines=[("f", 1, "5 5")],
    )
    point_files.repair_centroid_files(spark, source, store.root)
    (output_file,) = Path(store.path("centres")).rglob("*.txt")
    assert output_file.read_text() == "9.0 9.0;\n1.0 1.0;\n5.0 5.0;\n"


def test_resumed_run_checkpoints_centres_every_iteration(spark, tmp_path, store):
    lines = [("f", line_no, f"{x} 0") for line_no, x in enumerate([0, 4, 6, 20], 1)]
    source = append_rows(
        tmp_path, centroid_lines=[("f", 1, "0 0;"), ("f", 2, "1 0;")], point_lines=lines
    )
    point_files.resume_point_file_clustering(spark, source, store.root, k=2)
    checkpoints_df = spark.read.parquet(store.path("progress/*/*/passes/*"))
    centre_history = collect_sorted_tuples(
        checkpoints_df.filter("model.step != 'done'"),
        "model.iterations",
        "model.clusters[1].centre",
    )
    assert centre_history == [
        (n, packed([x, 0])) for n, x in enumerate([10, 13, 20, 20], 1)
    ]
    assert read_point_lines(store, "centres")[0] == ("f", "20.0 0.0;")


def test_export_overwrites_previous_export(spark, source, tmp_path, out):
    assert point_files.export_keyword_point_files(spark, source, out).count() == 5
    other_source = append_rows(tmp_path, images=[make_image_row("a", "Cat", 1)])
    assert collect_sorted_tuples(
        point_files.export_keyword_point_files(spark, other_source, out)
    ) == [("Cat", descriptor(1))]


def test_exported_files_can_be_clustered_independently(spark, source, store):
    point_files.export_keyword_point_files(spark, source, store.root)
    (partition_dir,) = Path(store.path("keyword_points")).rglob("set=cat-*")
    clusters_df = point_files.cluster_point_folder(
        spark, "cat", str(partition_dir), dimension=144, pooled=True
    )
    assert collect_sorted_tuples(clusters_df, "centre[0]", "cardinality") == [
        (0.5, 2),
        (10, 1),
        (20, 1),
    ]


def test_whole_collection_clustering_writes_themes_and_image_assignments(
    spark, source, store
):
    variants.cluster_whole_collection(spark, source, store.root)
    image_themes_df = (
        store.log("image_themes").read().join(store.log("themes").read(), "cluster_id")
    )
    assert collect_sorted_tuples(image_themes_df, "id", "cluster_center[0]") == [
        ("c0", 0),
        ("c1", 1),
        ("c10", 10),
        ("c20", 20),
        ("d", 5),
    ]


def test_cli_chains_jobs_and_returns_nonzero_on_failure(
    spark, source, store, tmp_path, capsys
):
    assert (
        main(
            ["batch_cluster_images", "--data", source, "--out", store.root, "--k", "1"]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh_speed_table",
                "--data",
                source,
                "--store",
                store.root,
                "--out",
                store.root,
            ]
        )
        == 0
    )
    assert main(["compact", store.root]) == 0
    assert collect_sorted_tuples(store.speed.state(), "keyword", "member_id") == [
        ("cat", "c10"),
        ("dog", "d"),
    ]

    image_path = tmp_path / "picture.png"
    assert (
        main(
            [
                "cluster_picture",
                "cat",
                "0",
                str(image_path),
                "--data",
                source,
                "--store",
                store.root,
            ]
        )
        == 0
    )
    assert image_path.read_bytes() == RED
    assert (
        main(["cluster_picture", "cat", "5", str(tmp_path / "none"), "--data", source])
        == 1
    )
    assert (
        main(["batch_cluster_images", "--table", "images", str(tmp_path / "missing")])
        == 1
    )
