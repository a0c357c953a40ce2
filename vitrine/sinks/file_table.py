"""Image file storage: the bytes are stored in *packs*, and a narrow index maps each path to its row in a pack.

A pack is a Parquet commit with very small row groups. Lookups join their keys with the index only, then read just the
row groups that contain a requested image. The image bytes read therefore scale with the number of keys, however
large, and neither merging nor compacting the table rewrites image data.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.folders import resolve_arrow_path, qualify_path
from vitrine.operators.joins import semi_join
from vitrine.operators.ranking import first_per_key
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import (
    BINARY,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    struct_schema,
)
from vitrine.session import get_max_partition_bytes, shuffle_partitions
from vitrine.sinks.commits import Commit, CommitLog
from vitrine.sinks.upserts import UNMERGED_SUFFIX, UpsertTable
from vitrine.sources.tables import (
    Source,
    LookupKeys,
    read_file_metadata,
    lookup_rows,
    read_table,
)

logger = logging.getLogger(__name__)

FILE_VERSION_SCHEMA = struct_schema(
    file_path=STRING, modified_at=TIMESTAMP, checksum=LONG, size_bytes=LONG
)
INDEX_SCHEMA = StructType(
    [*FILE_VERSION_SCHEMA, *struct_schema(pack=STRING, part=STRING, row=LONG)]
)
PACK_SCHEMA = StructType([*FILE_VERSION_SCHEMA, *struct_schema(content=BINARY)])

# A row group is the smallest unit read for a key. It is capped at 32 KiB or 16 images, so a typical photo gets its own.
# Limiting the rows per file and disabling statistics keeps the footers small.
PACK_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 10,
    "parquet.block.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "parquet.enable.dictionary": False,
    "maxRecordsPerFile": 2048,
}
BYTES_PER_BATCH = 4 << 20


class FileTable:
    """A table of files keyed by path. The latest version wins, regardless of write order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path, PACK_SCHEMA)
        self.index = UpsertTable(
            spark, f"{path}_index", INDEX_SCHEMA, _get_latest_versions
        )

    def is_empty(self) -> bool:
        return self.index.is_empty()

    def listing(self) -> DataFrame:
        return self.index.read().select("file_path", "modified_at", "size_bytes")

    def read(self) -> DataFrame:
        return self._fetch(self.index.read())

    def read_matching(self, lookup_keys: LookupKeys) -> DataFrame:
        return self._fetch(
            self.index.read_matching(lookup_keys),
            len(lookup_keys) if isinstance(lookup_keys, Sequence) else None,
        )

    def stream(self, options: dict) -> DataFrame:
        return self.index.stream(options)

    def upsert(self, files: DataFrame) -> None:
        """Write the files without a shuffle. They become visible once they are indexed."""
        self.index.append(self._entries([self._pack(files)]))

    def take_in(self, source: Source, file_paths: DataFrame | None = None) -> None:
        """Ingest new or updated files from the source, optionally restricted to ``file_paths``."""
        if self.is_empty() and file_paths is None:
            return self.upsert(read_table(self.spark, source, "image_files"))
        source_files = read_file_metadata(self.spark, source)
        stored = self.listing().selectExpr("file_path", "modified_at AS stored_at")
        if file_paths is not None:
            source_files = semi_join(source_files, file_paths, ["file_path"])
        changed = source_files.join(stored, "file_path", "left").where(
            "stored_at IS NULL OR stored_at < modified_at"
        )
        if (changed_paths := stage_with_stats(changed.select("file_path"))).count:
            self.upsert(lookup_rows(self.spark, source, "image_files", changed_paths))

    def compact(self) -> None:
        self.index.compact()

    def keep_only(self, images: UpsertTable, spare_share: float = 0.0) -> None:
        """Garbage-collect old file versions and files not referenced by any image's ``image_path``.

        A pack is rewritten if its fraction of dead rows exceeds ``spare_share``, and small packs are merged.
        The images are read last, so a concurrently written file is safe as long as its image row was written first.
        """
        commits = self.index.log.commits()
        packs = self.log.commits()
        appended = [
            commit for commit in commits if commit.name.endswith(UNMERGED_SUFFIX)
        ]
        appended_counts = _count_rows_per_pack(self.index.unmerged(appended))
        indexed_counts = appended_counts + _count_rows_per_pack(
            self.index.unmerged(
                [commit for commit in commits if commit not in appended]
            )
        )
        entries = self.index.unmerged(commits).union(
            self._entries([pack for pack in packs if pack.name not in indexed_counts])
        )
        referenced_paths = images.read().selectExpr("image_path AS file_path")
        live = stage(
            semi_join(_get_latest_versions(entries), referenced_paths, ["file_path"])
        )

        # An appended index commit lists every row of its pack, so only the other packs need to be scanned.
        row_counts = _count_rows_per_pack(
            self._entries([pack for pack in packs if pack.name not in appended_counts])
        )
        row_counts += Counter({pack.name: appended_counts[pack.name] for pack in packs})
        live_stats = {
            row[0]: row[1:]
            for row in live.groupBy("pack")
            .agg(F.count("*"), F.sum("size_bytes"))
            .collect()
        }
        dense_packs = {
            name: size
            for name, (count, size) in live_stats.items()
            if count >= (1 - spare_share) * row_counts[name]
        }
        small_packs = {
            name
            for name, size in dense_packs.items()
            if size < get_max_partition_bytes(self.spark)
        }
        if (
            len(to_rewrite := live_stats.keys() - dense_packs.keys()) + len(small_packs)
            > 1
        ):
            to_rewrite |= small_packs
        if to_rewrite:
            needs_rewrite = F.col("pack").isin(*to_rewrite)
            # Stage the entries: writing the index takes two passes, and a pack's many small row groups are slow to scan.
            repacked = stage(
                self._entries([self._pack(self._fetch(live.where(needs_rewrite)))])
            )
            live = live.where(~needs_rewrite).union(repacked)
        if (
            to_rewrite
            or len(commits) > 1
            or indexed_counts
            != {name: count for name, (count, _) in live_stats.items()}
        ):
            self.index.replace(commits, live)
        obsolete_packs = [
            pack
            for pack in packs
            if pack.name in to_rewrite or pack.name not in live_stats
        ]
        self.log.supersede(obsolete_packs)
        logger.info(
            "%d of %d packs in %s were superseded",
            len(obsolete_packs),
            len(packs),
            self.log.path,
        )

    def _pack(self, files: DataFrame) -> Commit:
        df = files.withColumns(
            {"checksum": F.xxhash64("content"), "size_bytes": F.octet_length("content")}
        )
        return self.log.save(
            df.to(PACK_SCHEMA).write.format("parquet").options(**PACK_WRITE_OPTIONS)
        )

    def _entries(self, packs: Sequence[Commit]) -> DataFrame:
        """Build index entries for the packs without reading their content column."""
        pack = F.element_at(F.split("_metadata.file_path", "/"), -2)
        entries = self.log.read(packs).select(
            *FILE_VERSION_SCHEMA.names,
            pack,
            "_metadata.file_name",
            "_metadata.row_index",
        )
        return entries.toDF(*INDEX_SCHEMA.names)

    def _fetch(
        self, entries: DataFrame, max_partitions: int | None = None
    ) -> DataFrame:
        num_partitions = shuffle_partitions(self.spark)
        partitioned = entries.repartition(
            min(num_partitions, max_partitions or num_partitions), "part"
        )
        read = partial(read_pictures, folder=qualify_path(self.spark, self.log.path))
        return partitioned.sortWithinPartitions("pack", "part", "row").mapInArrow(
            read, TABLE_SCHEMAS["image_files"]
        )


def read_pictures(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the files for index entries sorted by pack, part and row. Each row group is read at most once."""
    (fs, path), schema, buffer, buffered_bytes = (
        resolve_arrow_path(folder),
        to_arrow_schema(TABLE_SCHEMAS["image_files"]),
        [],
        0,
    )
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for part_path, part_entries in groupby(
        entries, lambda entry: f"{entry['pack']}/{entry['part']}"
    ):
        with fs.open_input_file(f"{path}/{part_path}") as file:
            part = pq.ParquetFile(file)
            offsets = np.cumsum(
                [
                    0,
                    *(
                        part.metadata.row_group(i).num_rows
                        for i in range(part.num_row_groups)
                    ),
                ]
            )
            for row_group, group_entries in groupby(
                part_entries,
                lambda entry: offsets.searchsorted(entry["row"], "right") - 1,
            ):
                contents = part.read_row_group(
                    row_group, ["content"], use_threads=False
                )["content"]
                for entry in group_entries:
                    buffer.append(
                        entry
                        | {
                            "content": contents[
                                entry["row"] - offsets[row_group]
                            ].as_py()
                        }
                    )
                    buffered_bytes += len(entry["file_path"]) + (
                        entry["size_bytes"] or 0
                    )
                if buffered_bytes > BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _count_rows_per_pack(entries: DataFrame) -> Counter[str]:
    return Counter(dict(entries.groupBy("pack").count().collect()))


def _get_latest_versions(entries: DataFrame) -> DataFrame:
    return first_per_key(
        entries,
        ["file_path"],
        [F.desc("modified_at"), "checksum", F.desc("pack"), "part", "row"],
    )
