"""Test streaming job output and incremental processing of new input. All statuses are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.building import (
    append_rows,
    at,
    bmp,
    cell,
    make_cluster_row,
    descriptor,
    encoded,
    event,
    make_image_row,
    make_palette_png,
    make_solid_png,
    status,
    collect_sorted_tuples,
    version,
)
from tests.support.running import Stopped, stopping
from vitrine.schemas import TABLE_SCHEMAS
from vitrine.sinks.store import Store
from vitrine.sources.tables import with_table_overrides
from vitrine.streaming import cycles, descriptors, history, ingest, monitors, speed
from vitrine.streaming.runner import Pace

BLACK = make_solid_png(0, side=1)
WHITE = make_solid_png(255, side=1)
MEDIA = [
    ("http://a/black", 200, BLACK),
    ("http://a/white", 200, WHITE),
    ("http://a/page", 200, b"<html>"),
    ("http://a/gone", 404, BLACK),
    ("http://a/slow", None, None),
    ("http://a/void", 200, None),
    ("a/no-scheme", 200, BLACK),
]


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


@pytest.fixture
def source(tmp_path):
    return append_rows(
        tmp_path / "tables",
        tracked_keywords=[("cat",)],
        remote_media=MEDIA,
        images=[make_image_row("first", "cat", 5), make_image_row("second", "cat", 50)],
        batch_clusters=[
            make_cluster_row("cat", 1, 0, "first"),
            make_cluster_row("cat", 2, 0, "second", 50),
            make_cluster_row("owl", 1, 0, "x"),
        ],
    )


def test_ingest_stores_files_images_and_failed_downloads(spark, source, store):
    append_rows(
        source,
        statuses=[
            status(1, 0, "cat", *(url for url, *_ in MEDIA[1:]), "http://a/unknown")
        ],
    )
    ingest.stream_photo_ingest(spark, source, store.root)
    paths = ["/images/cat/page", "/images/cat/white"]
    assert collect_sorted_tuples(store.files.read(), "file_path", "content") == list(
        zip(paths, [b"<html>", WHITE])
    )
    assert collect_sorted_tuples(store.images.read().drop("id", "updated_at")) == [
        ("cat", path, None) for path in paths
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_tuples(
            store.rejected("downloads").read(), "reason"
        )
    ]
    assert reasons == [
        "http_404",
        "malformed_url",
        "no_content",
        "timeout",
        "unreachable",
    ]


def test_ingest_deduplicates_downloads(spark, source, store):
    requested_urls = []

    def fake_downloader(urls):
        requested_urls.extend(collect_sorted_tuples(urls))
        return urls.withColumns({"http_status": F.lit(200), "content": F.lit(BLACK)})

    for status_id, urls in enumerate(
        [["http://a/1", "http://a/1"], ["http://a/1", "http://a/2"]]
    ):
        append_rows(source, statuses=[status(status_id, 0, "cat", *urls)])
        photos = ingest.stream_photo_ingest(
            spark, source, store.root, downloader=fake_downloader
        )
    assert (
        requested_urls
        == collect_sorted_tuples(photos, "image_url")
        == [("http://a/1",), ("http://a/2",)]
    )


def test_speed_layer_resumes_from_cold_start_output(spark, source, store):
    append_rows(source, statuses=[status(1, 0, "cat dog", "http://a/black")])
    assert collect_sorted_tuples(
        cycles.cold_start_gallery(spark, source, store.root), "image_path"
    ) == [("/images/cat/black",)]

    append_rows(
        source, statuses=[status(2, 1, "cat dog", "http://a/white", "http://a/page")]
    )
    summary = speed.speed_layer_end_to_end(
        spark, store.as_source(source), store.root, keywords=["cat", "dog"]
    )
    assert collect_sorted_tuples(summary.drop("member_ids")) == [
        ("cat", 3, 2, 1),
        ("dog", 2, 1, 0),
    ]
    assert store.images.read().filter("features IS NOT NULL").count() == 3
    assert (
        collect_sorted_tuples(store.rejected("downloads").read(), "reason")
        == [("undecodable",)] * 2
    )


def test_descriptor_is_extracted_from_latest_image_path(spark, source, store):
    append_rows(
        source,
        image_files=[
            ("/black", at(0), BLACK),
            ("/white", at(0), WHITE),
            ("/bad", at(0), b""),
        ],
    )
    append_rows(
        source,
        image_cells=[
            cell("a", "image_path", 1, "/white"),
            cell("b", "image_path", 1, "/bad"),
        ],
    )
    append_rows(
        source,
        image_cells=[
            cell("a", "image_path", 3, "/black"),
            cell("c", "image_path", 1, "/none"),
        ],
    )
    append_rows(
        source,
        image_cells=[
            cell("a", "image_path", 2, "/white"),
            cell("b", "image_path", 1, "/bad"),
        ],
    )
    descriptors.stream_describe_downloads(
        spark, source, store.root, Pace(files_per_batch=1)
    )
    assert collect_sorted_tuples(store.images.read(), "id", "features") == [
        ("a", encoded(descriptor(7)))
    ]
    assert collect_sorted_tuples(
        store.rejected("descriptions").read(), "id", "reason"
    ) == [("b", "undecodable"), ("c", "no_file")]


def test_all_clusters_of_updated_keyword_are_written_and_new_batch_overrides_them(
    spark, source, store
):
    append_rows(
        source,
        feature_events=[
            event("near", "cat", 1, 2),
            event("tie", "cat", 1, 50),
            ("bad", "cat", [], at(1)),
        ],
    )
    speed.stream_speed_clusters(spark, source, store.root)
    assert collect_sorted_tuples(
        store.speed.log.read_latest(),
        "cluster_nearest_member_id",
        "cluster_nearest_member",
    ) == [
        ("near", encoded(descriptor(2))),
        ("second", encoded(descriptor(50))),
    ]
    assert collect_sorted_tuples(store.rejected("events").read(), "id", "reason") == [
        ("bad", "wrong_dimension")
    ]

    append_rows(source, batch_clusters=[make_cluster_row("cat", 1, 9, "first", 0)])
    state = speed.stream_speed_clusters(spark, source, store.root).filter(
        "keyword = 'cat'"
    )
    assert collect_sorted_tuples(state, "batch_version", "member_id") == [
        (version(9), "first")
    ]


def test_running_stream_picks_up_new_batch_version(spark, source, store):
    append_rows(source, feature_events=[event("early", "cat", 1, 2)])
    speed_writes = []

    def append_input_then_stop(path: str) -> bool:
        speed_writes.extend([path] * path.endswith("/speed"))
        if path.endswith("/speed") and len(speed_writes) == 2:
            append_rows(
                source, batch_clusters=[make_cluster_row("cat", 1, 9, "first", 0)]
            )
            append_rows(source, feature_events=[event("e", "cat", 9, 3)])
        return len(speed_writes) == 4

    with stopping(append_input_then_stop), pytest.raises(
        Exception, match="stopped after"
    ):
        speed.stream_speed_clusters(
            spark, source, store.root, Pace(follow="100 milliseconds")
        )
    assert collect_sorted_tuples(
        store.speed.state().filter("keyword = 'cat'"), "batch_version", "member_id"
    ) == [(version(9), "e")]
    assert not spark.streams.active


def test_idle_stream_picks_up_new_batch_version(spark, source, store):
    (Path(source) / "statuses.parquet").mkdir()
    pending_batches = [
        [make_cluster_row("cat", 2, 9, "second")],
        [
            make_cluster_row("cat", 1, 9, "first"),
            make_cluster_row("cat", 1, 5, "older"),
        ],
    ]

    def publish_then_stop(path: str) -> bool:
        return not (
            pending_batches
            and append_rows(source, batch_clusters=pending_batches.pop(0))
        )

    with stopping(publish_then_stop), pytest.raises(Stopped):
        speed.speed_layer_end_to_end(
            spark, source, store.root, Pace(follow="100 milliseconds")
        )
    state = store.speed.state(["cat"])
    assert collect_sorted_tuples(state, "batch_version", "member_id") == [
        (version(9), "first"),
        (version(9), "second"),
    ]
    assert not spark.streams.active


@pytest.mark.parametrize(
    "formats, described", [({}, 2), ({"formats": ["png", "bmp"]}, 3)]
)
def test_speed_layer_extracts_descriptors_from_any_png_and_opt_in_formats(
    spark, source, formats, described
):
    media = [
        ("http://a/palette", 200, make_palette_png(1, 2, 3)),
        ("http://a/bmp", 200, bmp(1, 2, 3)),
    ]
    append_rows(
        source,
        remote_media=media,
        statuses=[status(1, 0, "cat", "http://a/black", *(url for url, *_ in media))],
    )
    assert (
        speed.speed_layer_end_to_end(spark, source, **formats).first().images_described
        == described
    )


def test_unusable_events_are_rejected_with_reason(spark, source, store):
    events = [
        event("good", "cat", 1),
        event("early", "cat", -1),
        event("unnamed", None, 1),
        ("bad", "cat", [], at(1)),
    ]
    append_rows(source, feature_events=events, image_cells=[])
    history.stream_assign_events(spark, source, store.root)
    assert collect_sorted_tuples(
        store.stream_output("event_assignments").read(), "id"
    ) == [("good",)]
    assert collect_sorted_tuples(
        store.rejected("event_assignments").read(), "id", "outcome", "reason"
    ) == [
        ("bad", "invalid", "wrong_dimension"),
        ("early", "no_snapshot", None),
        ("unnamed", "invalid", "no_keyword"),
    ]
    descriptors.stream_feature_writer(spark, source, store.root)
    assert collect_sorted_tuples(
        store.rejected("feature_writes").read(), "id", "reason"
    ) == [("bad", "wrong_dimension")]


def test_late_event_rewrites_change_feed(spark, source, store):
    def process_events(*events):
        append_rows(source, feature_events=events)
        return collect_sorted_tuples(
            speed.stream_member_changes(spark, source, store.root), "id", "previous_id"
        )

    assert process_events(event("b", "cat", 2, 4), event("c", "cat", 3, 1)) == [
        ("b", "first"),
        ("c", "b"),
    ]
    assert process_events(event("a", "cat", 1, 3)) == [("a", "first"), ("c", "a")]


def test_late_batch_reassigns_events_by_event_time(spark, source, store):
    def run():
        states = history.stream_snapshot_override(spark, source, store.root).filter(
            "keyword = 'cat'"
        )
        return collect_sorted_tuples(
            states.filter("cluster_index = 0"), "is_current", "event_count", "member_id"
        )

    append_rows(
        source,
        feature_events=[
            event("before", "cat", 1, 3),
            event("at the instant", "cat", 5, 1),
        ],
    )
    assert run() == [(True, 2, "at the instant")]
    append_rows(source, batch_clusters=[make_cluster_row("cat", 4, 5, "second", 0)])
    assert run() == [(False, 1, "before"), (True, 1, "at the instant")]
    assert collect_sorted_tuples(store.speed.state(), "keyword", "batch_version") == [
        ("cat", version(5)),
        ("owl", version(0)),
    ]


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(
    spark, source, store
):
    for start in (0, 10_000):
        urls = [f"http://a/{number}" for number in range(start, start + 20_000)]
        append_rows(
            source,
            statuses=[status(start + n, 0, "cat", *urls[n::200]) for n in range(200)],
        )
        estimate = (
            monitors.stream_approx_distinct_photos(spark, source, store.root)
            .first()
            .distinct_photos
        )
    assert estimate == pytest.approx(30_000, rel=0.05)


def test_late_and_duplicate_rows_are_counted_exactly_once(spark, source, store):
    for statuses in (
        [status(1, 0, "cat"), status(2, 9000, "cat")],
        [],
        [status(1, 0, "cat"), status(3, 0.5, "cat")],
    ):
        append_rows(source, statuses=statuses)
    counts = monitors.stream_hourly_photo_counts(spark, source, store.root, Pace(1))
    assert collect_sorted_tuples(counts, "hour_start", "status_count") == [
        (at(0), 2),
        (at(9000), 1),
    ]


def test_source_table_can_be_overridden_with_custom_stream(
    spark, source, store, tmp_path
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        '{"status_id": 1, "created_at": "2025-03-22T00:10:00Z", "text": "#Cat"}'
    )
    json_source = with_table_overrides(
        source,
        statuses=lambda: spark.readStream.json(
            str(tmp_path / "feed"), TABLE_SCHEMAS["statuses"]
        ),
    )
    assert collect_sorted_tuples(
        monitors.stream_hourly_photo_counts(spark, json_source, store.root)
    ) == [("cat", at(0), 1, 0, 0)]
