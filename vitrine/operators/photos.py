"""Match statuses to tracked keywords, extract their photo URLs and download the photos."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_token, tokens
from vitrine.operators.joins import lookup_join, semi_join

MEDIA_LISTS = ("extended_media", "media")
PHOTO_MEDIA_TYPE = "photo"

# Takes distinct ``url`` values; returns ``url``, ``http_status`` and ``content`` for the reachable ones.
Downloader = Callable[[DataFrame], DataFrame]


def match_keywords(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per tracked ``keyword`` it contains as a whole token (case-insensitive).

    This is an equi-join on tokens, so its cost does not grow with the number of keywords.
    """
    keyword_tokens = keywords.filter(is_token("keyword")).select(
        F.lower("keyword").alias("token"), "keyword"
    )
    status_tokens = statuses.withColumn("token", F.explode(tokens("text"))).drop("text")
    return lookup_join(
        status_tokens, keyword_tokens, ["token"], spread_by=["status_id"]
    ).drop("token")


def photo_entries(statuses: DataFrame) -> DataFrame:
    """Explode both media lists into one row per photo, with the list name and the photo's index in that list."""
    media_lists = F.array(
        *(
            F.struct(F.lit(name).alias("list_name"), F.col(name).alias("entries"))
            for name in MEDIA_LISTS
        )
    )
    return (
        statuses.select("status_id", F.inline(media_lists))
        .select(
            "status_id",
            "list_name",
            F.posexplode("entries").alias("entry_index", "entry"),
        )
        .filter(_is_photo(F.col("entry")))
        .select(
            "status_id",
            "list_name",
            "entry_index",
            F.col("entry.url").alias("image_url"),
        )
    )


def photo_urls() -> Column:
    """Return an array of the photo URLs in both media lists of a status, including duplicates."""
    entries = F.concat(*(F.coalesce(name, F.array()) for name in MEDIA_LISTS))
    return F.filter(entries, _is_photo)["url"]


def keyword_statuses(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per status row and matched keyword, with a ``photos`` array of URLs."""
    return match_keywords(
        statuses.select(
            "status_id", "created_at", "text", photo_urls().alias("photos")
        ),
        keywords,
    )


def keyword_photos(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per status row, matched keyword and distinct ``image_url``. Only statuses with photos are tokenised."""
    matches = keyword_statuses(statuses, keywords).filter(F.array_size("photos") > 0)
    return matches.withColumn("image_url", F.explode(F.array_distinct("photos"))).drop(
        "photos"
    )


def make_recorded_downloader(remote_media: DataFrame) -> Downloader:
    """Create a downloader backed by a table of recorded responses, such as a crawler's output."""
    return lambda urls: semi_join(remote_media, urls, ["url"])


def fetch_responses(photos: DataFrame, downloader: Downloader) -> DataFrame:
    """Request each distinct ``image_url`` once, returning ``content`` or a failure ``reason`` for the reachable ones."""
    http_status = F.col("http_status")
    failure_reason = (
        F.when(http_status.isNull(), "timeout")
        .when(http_status != 200, F.concat(F.lit("http_"), http_status))
        .when(F.isnull("content"), "no_content")
    )
    return downloader(photos.select(F.col("image_url").alias("url")).distinct()).select(
        F.col("url").alias("image_url"),
        failure_reason.alias("reason"),
        F.when(failure_reason.isNull(), F.col("content")).alias("content"),
    )


def with_response(photos: DataFrame, responses: DataFrame) -> DataFrame:
    """Left-join photos to their responses, setting ``reason`` to ``unreachable`` for unmatched photos."""
    joined = lookup_join(
        photos, responses.withColumn("reached", F.lit(True)), ["image_url"], "left"
    )
    return joined.withColumn(
        "reason", F.expr("if(reached, reason, 'unreachable')")
    ).drop("reached")


def _is_photo(entry: Column) -> Column:
    return (entry["type"] == PHOTO_MEDIA_TYPE) & entry["url"].isNotNull()
