"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page into a pattern tree (see ``page_patterns``). Pages on the same host with the same pattern share
   a *layout*, and their slot statistics are pre-aggregated before the shuffle.
2. Strip label names that are rare on a host, such as page-specific ids. Then align and merge the host's layouts
   sequentially into its *wrapper*: first within shards, then across shards.
3. Align each layout with the wrapper and use the wrapper's host-wide statistics to classify which slots hold
   article content (see ``page_article``).
4. Join the pages with their layout's slot selection and keep the text of the selected slots.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StructType
from xxhash import xxh3_128_digest, xxh32_intdigest

from vitrine.llm.arrays import split_batches_by_bytes
from vitrine.llm.corpus import sanitise_text
from vitrine.llm.page_article import Figures, classify_article_slots
from vitrine.llm.page_patterns import Node, folded, merge
from vitrine.llm.page_reading import LABEL_MARKERS, parse_page
from vitrine.operators.joins import lookup_join
from vitrine.operators.staging import stage
from vitrine.schemas import BINARY, LONG, STRING, struct_schema
from vitrine.session import shuffle_partitions

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Number of shards per host at each level of the hierarchical layout merge.
MERGE_SHARD_COUNTS = (4096, 64, 1)
# A label is part of a host's templates if it occurs in different articles and on at least one in this many pages.
PAGES_PER_LABEL = 1000
ROWS_PER_BATCH = 256
LAYOUT_LABELS_SCHEMA = struct_schema(
    host=STRING,
    layout=BINARY,
    labels=ArrayType(STRING),
    pages=LONG,
    least_story=LONG,
    most_story=LONG,
)
SLOT_SELECTION_SCHEMA = struct_schema(layout=BINARY, kept=ArrayType(BooleanType()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, with blocks in page order separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null and empty
    pages yield empty text; long or malformed pages are parsed in full. Pages without a host share one wrapper, and
    a host's only page is classified on its own. Ties between equally weighted sections go to the first. Every input
    row produces a result, including duplicates and rows with null ids. Other columns are ignored, and empty input
    returns no rows.
    """
    pages_with_host = _with_host(pages)
    slot_selections = _select_content_slots(
        stage(_generalise_layouts(_aggregate_layouts(pages_with_host)))
    )
    schema = "page_id long, url string, layout binary, blocks array<string>, slots array<int>"
    joined = lookup_join(
        pages_with_host.mapInArrow(_extract_blocks, schema),
        slot_selections,
        ["layout"],
        "left",
        spread_by=["page_id"],
    )
    article_blocks = F.filter(
        "blocks", lambda _, index: F.get("kept", F.get("slots", index))
    )
    return joined.select(
        "page_id", "url", F.array_join(article_blocks, "\n\n").alias("text")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with its ``wrapper`` in human-readable form, such as ``<ul><li>#text</>+</>?``."""

    @F.arrow_udf("string")
    def format_patterns(patterns: pa.Array) -> pa.Array:
        return pa.array(
            [str(_deserialize_pattern(pattern)) for pattern in patterns.to_pylist()],
            pa.string(),
        )

    return _build_wrappers(
        _generalise_layouts(_aggregate_layouts(_with_host(pages)))
    ).select("host", format_patterns("pattern").alias("wrapper"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitise_text("url"), HOST_PATTERN, 1))
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        sanitise_text("html").alias("html"),
    )


def _layout_id(host: str, pattern: Node) -> bytes:
    return xxh3_128_digest(
        repr([host, *(row[:-1] for row in pattern.to_rows())]).encode()
    )


def _serialize_pattern(pattern: Node) -> str:
    return json.dumps(pattern.to_rows(), separators=(",", ":"))


def _deserialize_pattern(pattern: str) -> Node:
    return Node.from_rows(json.loads(pattern), Figures._make)


def _merge_pattern_stats(ours: Node, theirs: Node) -> Node:
    """Add the slot statistics of ``theirs`` to ``ours`` in place. Both patterns must have the same layout."""
    for our_slot, their_slot in zip(ours.slots(), theirs.slots()):
        our_slot.content += their_slot.content
    return ours


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in split_batches_by_bytes(batches, "pattern")
        for row in zip(*batch.to_pydict().values())
    )


def _aggregate_layouts(pages_with_host: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``layout``, with slot statistics aggregated across pages in ``pattern``."""

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            patterns = {}
            for host, html in zip(*batch.to_pydict().values()):
                pattern = _with_slot_stats(*parse_page(html))
                key = host, _layout_id(host, pattern)
                patterns[key] = (
                    _merge_pattern_stats(patterns[key], pattern)
                    if key in patterns
                    else pattern
                )
            hosts, layouts = zip(*patterns)
            yield pa.record_batch(
                {
                    "host": hosts,
                    "layout": layouts,
                    "pattern": list(map(_serialize_pattern, patterns.values())),
                }
            )

    partial_aggregates = pages_with_host.select("host", "html").mapInArrow(
        pre_aggregate, "host string, layout binary, pattern string"
    )
    return _reduce_patterns(partial_aggregates, "layout", _merge_pattern_stats)


def _generalise_layouts(layouts: DataFrame) -> DataFrame:
    """Strip label names that are rare on their host, so that wrapper size does not grow with the page count."""

    def iter_label_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for host, layout, pattern in rows:
            nodes = list(_deserialize_pattern(pattern).walk())
            if stats := next((node.content for node in nodes if node.content), None):
                labels = {
                    node.label
                    for node in nodes
                    if "." in node.label and not node.label.endswith(LABEL_MARKERS)
                }
                yield host, layout, list(
                    labels
                ), stats.pages, stats.least_story, stats.most_story

    def extract_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(iter_label_rows(_rows(batches)), LAYOUT_LABELS_SCHEMA)

    @F.arrow_udf("string")
    def strip_rare_names(patterns: pa.Array, rare_labels: pa.Array) -> pa.Array:
        return pa.array(
            map(_strip_label_names, patterns.to_pylist(), rare_labels.to_pylist()),
            pa.string(),
        )

    layouts = stage(layouts)
    layout_labels = stage(layouts.mapInArrow(extract_labels, LAYOUT_LABELS_SCHEMA))
    exploded = layout_labels.withColumn("label", F.explode("labels"))
    label_keys = ["host", "label"]
    is_shared = F.min("least_story") != F.max("most_story")
    label_counts = exploded.groupBy(*label_keys).agg(
        F.sum("pages").alias("pages"), is_shared.alias("is_shared")
    )
    host_counts = layout_labels.groupBy("host").agg(F.sum("pages").alias("host_pages"))
    common_labels = lookup_join(label_counts, host_counts, ["host"]).where(
        f"is_shared AND pages * {PAGES_PER_LABEL} >= host_pages"
    )
    rare_labels = lookup_join(
        exploded.select("layout", *label_keys),
        common_labels.select(label_keys),
        label_keys,
        "left_anti",
    )
    joined = layouts.join(
        rare_labels.groupBy("layout").agg(F.collect_list("label").alias("rare")),
        "layout",
        "left",
    )
    return joined.select(
        "host", "layout", strip_rare_names("pattern", "rare").alias("pattern")
    )


def _strip_label_names(pattern: str, labels: list[str] | None) -> str:
    if not labels:
        return pattern
    nodes = list(_deserialize_pattern(pattern).walk())
    rare_labels = set(labels)
    for node in reversed(nodes):
        node.label, node.children = (
            node.tag if node.label in rare_labels else node.label
        ), folded(node.children)
    return _serialize_pattern(nodes[0])


def _to_record_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), schema=to_arrow_schema(schema)
        )


def _build_wrappers(layouts: DataFrame) -> DataFrame:
    wrappers = layouts.select("host", F.xxhash64("layout").alias("share"), "pattern")
    for num_shards in MERGE_SHARD_COUNTS:
        sharded = wrappers.withColumns(
            {"order": F.col("share"), "share": F.pmod("share", F.lit(num_shards))}
        )
        wrappers = _reduce_patterns(sharded, "share", merge, "order")
    return wrappers.drop("share")


def _select_content_slots(layouts: DataFrame) -> DataFrame:
    """Return the ``kept`` slot mask for each ``layout``. Wrappers can be large, so each is sent once per shard."""

    def classify_layouts(rows: Iterable[tuple]) -> Iterator[tuple[bytes, list[bool]]]:
        for layout, pattern in rows:
            if layout is None:
                wrapper = _deserialize_pattern(pattern)
            else:
                yield layout, classify_article_slots(
                    _deserialize_pattern(pattern), wrapper
                )

    def classify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            classify_layouts(_rows(batches)), SLOT_SELECTION_SCHEMA
        )

    sharded = layouts.withColumn(
        "share",
        F.pmod(F.xxhash64("layout"), F.lit(shuffle_partitions(layouts.sparkSession))),
    )
    wrappers = lookup_join(
        sharded.select("host", "share").distinct(), _build_wrappers(layouts), ["host"]
    )
    combined = sharded.unionByName(wrappers, allowMissingColumns=True).repartition(
        "host", "share"
    )
    ordered = combined.sortWithinPartitions(
        "host", "share", F.asc_nulls_first("layout")
    )
    return ordered.select("layout", "pattern").mapInArrow(
        classify_partition, SLOT_SELECTION_SCHEMA
    )


def _reduce_patterns(
    patterns: DataFrame, key: str, combine: Callable[[Node, Node], Node], *order_by: str
) -> DataFrame:
    """Reduce the patterns for each host and key in sort order, with only two deserialized at a time."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[:2])
        combined = (
            (
                *group_key,
                _serialize_pattern(
                    reduce(combine, (_deserialize_pattern(row[2]) for row in rows))
                ),
            )
            for group_key, rows in groups
        )
        return _to_record_batches(combined, schema)

    ordered = (
        patterns.repartition("host", key)
        .sortWithinPartitions("host", key, *order_by)
        .select("host", key, "pattern")
    )
    schema = ordered.schema
    return ordered.mapInArrow(reduce_partition, schema)


def _with_slot_stats(pattern: Node, blocks: list[tuple[str, int]], title: str) -> Node:
    """Populate a page's slots with statistics in place. A hash of the title and longest block identifies the article."""
    article_hash = xxh32_intdigest(
        (title + max((text for text, _ in blocks), key=len, default="")).encode()
    )
    for slot in pattern.slots():
        slot.content = Figures.of(
            [blocks[block_index] for block_index in sorted(slot.content)], article_hash
        )
    return pattern


def _extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with each page's layout id, its text blocks and the slot index of each block."""
    for batch in split_batches_by_bytes(batches, "html"):
        layouts, texts, slots = [], [], []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            pattern, blocks, _ = parse_page(html)
            slot_by_block = {
                block_index: slot_index
                for slot_index, slot in enumerate(pattern.slots())
                for block_index in slot.content
            }
            layouts.append(_layout_id(host, pattern))
            texts.append([text for text, _ in blocks])
            slots.append(
                [slot_by_block[block_index] for block_index in range(len(blocks))]
            )
        columns = {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "layout": layouts,
            "blocks": pa.array(texts, pa.list_(pa.string())),
            "slots": pa.array(slots, pa.list_(pa.int32())),
        }
        yield pa.record_batch(columns)
