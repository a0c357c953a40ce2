"""Ingestion: download the photos in statuses, store the files and register them in the image table."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vitrine.functions.codec import encode
from vitrine.functions.text import image_id, image_path, is_well_formed_url
from vitrine.kernels.picture_formats import FORMATS
from vitrine.operators.joins import lookup_join
from vitrine.operators.photos import (
    Downloader,
    keyword_photos,
    make_recorded_downloader,
    fetch_responses,
    with_response,
)
from vitrine.operators.pictures import Extractor, extract_photo_descriptors
from vitrine.operators.ranking import first_per_key
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import LONG, STRING, struct_schema
from vitrine.session import run_concurrently
from vitrine.sinks.store import Store
from vitrine.sources.tables import Source, read_table
from vitrine.streaming.runner import BatchHandler, Pace, run_stream

__all__ = ["stream_photo_ingest"]

LEDGER_SCHEMA = struct_schema(
    id=STRING,
    keyword=STRING,
    image_url=STRING,
    image_path=STRING,
    size_bytes=LONG,
    is_described=BooleanType(),
)


@dataclass
class StatusIngestor:
    """Ingests micro-batches of statuses. Each keyword and URL pair becomes one image, with an id derived only from that pair.

    A batch's downloads are committed to the ``ledger`` last. All other writes are idempotent upserts, so
    an interrupted batch can safely be retried, and a batch that is already in the ledger is skipped.
    Tracked keywords are reloaded for each batch, and a failed URL is retried when it appears again.

    Attributes:
        extractor: If set, extracts features from images in ``formats``, which are passed to ``on_described`` as event points.
    """

    source: Source
    store: Store
    downloader: Downloader | None = None
    extractor: Extractor | None = None
    formats: Sequence[str] = FORMATS
    on_described: BatchHandler = field(default=lambda events, batch_id: None)

    def __post_init__(self):
        self.ledger = self.store.stream_table("downloads", LEDGER_SCHEMA, ["id"])

    def __call__(self, statuses: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            return
        downloader = self.downloader or make_recorded_downloader(
            read_table(self.store.spark, self.source, "remote_media")
        )
        photos = stage(self._new_photos(statuses))
        is_valid_url = is_well_formed_url("image_url")
        # Stage the image content once. Only the file table rereads it; everything else needs just its size.
        responses = self._staged(
            fetch_responses(photos.filter(is_valid_url), downloader)
        )
        attempts = stage(with_response(photos, responses.drop("content")))
        downloaded = attempts.filter(F.isnull("reason"))

        decode_error = F.when(F.isnull("vector") & bool(self.extractor), "undecodable")
        reason = F.coalesce(
            F.when(~is_valid_url, "malformed_url"), "reason", decode_error
        )
        failed = attempts.select(
            "keyword", "image_url", reason.alias("reason")
        ).dropna()
        run_concurrently(
            lambda: self.store.set_aside_batch("downloads", failed, batch_id),
            lambda: self._register(downloaded, responses),
            lambda: self.on_described(
                downloaded.select("keyword", "id", "emitted_at", "vector").dropna(),
                batch_id,
            ),
        )
        self.ledger.revise(
            downloaded.withColumn("is_described", F.col("vector").isNotNull()), batch_id
        )

    def _new_photos(self, statuses: DataFrame) -> DataFrame:
        photos = (
            keyword_photos(
                statuses, read_table(self.store.spark, self.source, "tracked_keywords")
            )
            .groupBy("keyword", "image_url")
            .agg(F.min("created_at").alias("emitted_at"))
            .withColumns(
                {
                    "id": image_id("keyword", "image_url"),
                    "image_path": image_path("keyword", "image_url"),
                }
            )
        )
        if not (commits := self.ledger.log.commits()):
            return photos
        candidates = stage_with_stats(photos)
        return candidates.rows.join(
            self.ledger.unmerged(commits, candidates).select("id"), "id", "left_anti"
        )

    def _staged(self, responses: DataFrame) -> DataFrame:
        responses_with_size = responses.withColumn(
            "size_bytes", F.octet_length("content")
        )
        if self.extractor is None:
            return stage(
                responses_with_size.withColumn("vector", F.lit(None).cast("binary"))
            )
        return stage(
            extract_photo_descriptors(responses_with_size, self.extractor, self.formats)
        )

    def _register(self, downloaded: DataFrame, responses: DataFrame) -> None:
        """Write image rows before their files, so files never appear orphaned. If URLs share a path, use the latest."""
        latest = first_per_key(
            downloaded, ["image_path"], [F.desc("emitted_at"), "image_url"]
        )
        paths, _ = run_concurrently(
            lambda: stage_with_stats(
                latest.selectExpr(
                    "image_url", "image_path AS file_path", "emitted_at AS modified_at"
                )
            ),
            lambda: self.store.images.set_columns(
                downloaded.withColumn("features", encode("vector")), "emitted_at"
            ),
        )
        self.store.files.upsert(
            lookup_join(responses.select("image_url", "content"), paths, ["image_url"])
        )


def stream_photo_ingest(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    downloader: Downloader | None = None,
) -> DataFrame:
    """Stream the statuses that match tracked keywords, store their photos and register them as images.

    Downloads are served from ``remote_media`` unless another downloader is given. Malformed URLs are quarantined.
    """
    store = Store(spark, out_dir)
    ingestor = StatusIngestor(source, store, downloader)
    run_stream("intake", pace.read(spark, source, "statuses"), ingestor, store, pace)
    return ingestor.ledger.read().select(
        "keyword", "image_url", "id", "image_path", "size_bytes"
    )
