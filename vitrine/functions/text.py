"""Tokenise status text and derive image storage paths and IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_ROOT = "/images/"

TOKEN_CHARACTERS = r"\p{L}\p{N}"
WELL_FORMED_URL_PATTERN = r"\A(?i:https?)://[^/?#]"
# Skips the scheme and host, if any, and captures path and query.
URL_FILE_PATTERN = r"\A(?:[^:/?#]+:)?(?://[^/?#]*)?([^#]*)"


def tokens(text: Column | str) -> Column:
    """Split text into distinct lowercase tokens, each a maximal run of Unicode letters and digits."""
    # Replace delimiters first: lowercasing can add a combining mark, which would end a token.
    space_delimited = F.regexp_replace(text, f"[^{TOKEN_CHARACTERS} ]+", " ")
    return F.array_remove(F.array_distinct(F.split(F.lower(space_delimited), " ")), "")


def is_token(text: Column | str) -> Column:
    return F.rlike(text, F.lit(rf"\A[{TOKEN_CHARACTERS}]+\z"))


def is_well_formed_url(url: Column | str) -> Column:
    """Check whether the URL has an http or https scheme and a non-empty host."""
    return F.rlike(url, F.lit(WELL_FORMED_URL_PATTERN))


def image_path(keyword: Column | str, url: Column | str) -> Column:
    """Build ``/images/<keyword>/<path and query>``, without repeated or trailing slashes."""
    path = F.concat(
        F.lit(IMAGE_ROOT),
        keyword,
        F.lit("/"),
        F.regexp_extract(url, URL_FILE_PATTERN, 1),
    )
    return F.regexp_replace(path, r"/(?=/|\z)", "")


def extract_path_keyword(path: Column | str) -> Column:
    """Extract the keyword from an image's storage path, or null if the path is outside ``IMAGE_ROOT``."""
    return F.nullif(F.regexp_extract(path, rf"\A{IMAGE_ROOT}([^/]+)/", 1), F.lit(""))


def image_id(keyword: Column | str, url: Column | str) -> Column:
    """Derive a deterministic, UUID-formatted ID from the keyword and URL, so a replayed download keeps its ID."""
    digest = F.sha2(F.concat_ws(":", F.octet_length(keyword), keyword, url), 256)
    return F.regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
