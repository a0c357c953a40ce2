"""Check the physical plan properties that job performance depends on at scale."""

import re
from unittest.mock import Mock

import pytest

from tests.support.building import at, create_df, make_image_row, make_speed_write_row
from tests.support.running import get_executed_plan
from vitrine.operators.nearest import assign
from vitrine.operators.points import images_with_descriptors, image_points
from vitrine.plans import serving
from vitrine.plans.batch import batch_cluster_images
from vitrine.plans.features import import_feature_vectors
from vitrine.plans.serving import cluster_picture, serve_keyword_index
from vitrine.plans.steps import read_points_and_centres
from vitrine.schemas import STRING, TABLE_SCHEMAS, struct_schema
from vitrine.session import BROADCAST_BYTES
from vitrine.sinks import upserts
from vitrine.sinks.image_table import images_to_timestamped_rows
from vitrine.sinks.speed_table import latest_speed_rows
from vitrine.sinks.store import Store
from vitrine.sources.tables import lookup_rows, read_table


def test_assign_uses_single_python_operator_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(assign(*read_points_and_centres(spark, sample_dir)))
    assert not re.search(r"\bExchange", plan)
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_point_count_reads_only_keyword_column(spark, sample_dir):
    plan = get_executed_plan(
        image_points(read_table(spark, sample_dir, "images")).groupBy("keyword").count()
    )
    assert "ReadSchema: struct<keyword:string>" in plan


def test_decoding_runs_in_jvm_and_is_not_inlined_into_filters(spark, sample_dir):
    plan = get_executed_plan(
        images_with_descriptors(read_table(spark, sample_dir, "images"))
    )
    assert "unbase64" in plan and "Python" not in plan
    assert not re.search("Filter .*unbase64", plan)


def test_keyword_index_prunes_centre_columns(spark, sample_dir):
    assert (
        "ReadSchema: struct<keyword:string,batch_version:bigint>"
        in get_executed_plan(serve_keyword_index(spark, sample_dir))
    )


def test_cluster_lookup_pushes_down_keyword_filter(spark, sample_dir):
    speed_df = latest_speed_rows(read_table(spark, sample_dir, "speed_writes")).filter(
        "keyword = 'cat'"
    )
    assert "EqualTo(keyword,cat)" in get_executed_plan(speed_df)


def test_compacted_image_table_is_read_without_shuffle(spark, sample_dir, out):
    table = Store(spark, out).images
    table.take_in(read_table(spark, sample_dir, "images"))
    assert "Exchange" not in get_executed_plan(table.read())


def test_assign_avoids_join_when_centres_exceed_broadcast_threshold(
    spark, sample_dir, configure
):
    configure({BROADCAST_BYTES: 0})
    assert "Join" not in get_executed_plan(
        assign(*read_points_and_centres(spark, sample_dir))
    )


@pytest.mark.parametrize("job", [batch_cluster_images, import_feature_vectors])
def test_image_table_is_scanned_once(spark, sample_dir, job):
    images = read_table(spark, sample_dir, "images")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(
        spark, {"images": lambda: images.mapInArrow(count_rows, images.schema)}
    ).collect()
    assert rows_read.value == images.count()


@pytest.fixture
def used_store(spark, out, configure):
    """Return a store with one compacted and one later commit per table, and keep plan filters untruncated."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    store = Store(spark, out)
    for hours in range(3):
        files = [
            (f"/{number}", at(hours), bytes([number, hours])) for number in range(9)
        ]
        updates_by_table = {
            store.files: create_df(spark, files, TABLE_SCHEMAS["image_files"]),
            store.images: images_to_timestamped_rows(
                create_df(
                    spark,
                    [make_image_row("a", "cat", path="/1", hours=hours)],
                    TABLE_SCHEMAS["images"],
                )
            ),
            store.speed: create_df(
                spark,
                [make_speed_write_row("cat", 0, hours, 0, [], [], "a")],
                TABLE_SCHEMAS["speed_writes"],
            ),
        }
        for table, updates_df in updates_by_table.items():
            table.compact()
            table.upsert(updates_df)
    return store


def test_image_files_are_filtered_by_key_before_shuffle(spark, used_store, monkeypatch):
    keys_df = create_df(spark, [("/1",), ("/2",), (None,)], "file_path string")
    for max_pushed_keys, expected_fragment in ((5000, "In(file_path"), (1, "LeftSemi")):
        monkeypatch.setattr(upserts, "PUSHED_KEYS", max_pushed_keys)
        matched_df = lookup_rows(spark, used_store.as_source(), "image_files", keys_df)
        downstream_plan, _, upstream_plan = re.split(
            r"\bExchange", get_executed_plan(matched_df)
        )[:3]
        assert (
            expected_fragment in upstream_plan
            and "Join" not in downstream_plan
            and "content" not in upstream_plan
        )
        assert sorted(row.content for row in matched_df.collect()) == [
            bytes([1, 2]),
            bytes([2, 2]),
        ]


def test_lookup_reads_about_one_page_per_key(spark, out):
    table = Store(spark, out).stream_table("ids", struct_schema(id=STRING), ["id"])
    table.revise(
        spark.range(400_000, numPartitions=1).selectExpr("lpad(id, 6, '0') AS id"), 0
    )
    matched_df = table.read_matching(
        [f"{number:06}" for number in range(0, 400_000, 20_000)]
    )
    assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20 * 2 * upserts.PAGE_ROWS


def test_image_lookup_prunes_partitions_and_pushes_down_key_in_each_table(
    spark, used_store, monkeypatch
):
    monkeypatch.setattr(
        serving, "first_value", first_value_spy := Mock(wraps=serving.first_value)
    )
    assert cluster_picture(spark, used_store.as_source(), "cat", 0) == bytes([1, 2])
    for call, key in zip(
        first_value_spy.call_args_list, ["keyword", "id", "file_path"], strict=True
    ):
        plan = get_executed_plan(call.args[0])
        assert (
            re.search(r"PartitionFilters: \[[^\]]*bucket", plan)
            and plan.count(f"EqualTo({key},") == 2
        )


def test_member_path_lookup_prunes_features_column(spark, used_store):
    images = used_store.images.read_matching(["a"]).withColumnRenamed("id", "member_id")
    assert "features" not in get_executed_plan(serving._select_image_paths(images))
