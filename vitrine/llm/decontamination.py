"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct shingles that appear in a document. Jaccard similarity is a poor
proxy when the document is thousands of times longer, so the search uses bottom-k MinHash sketches instead of LSH bands:

1. Partition items by size, in powers of two. A partition's maximum size determines how many shingles a match may
   be missing, and therefore its sketch length. Its hash upper bound is the maximum hash in any of its sketches.
2. For each document, probe the partitions it is long enough to match, using its hashes up to their upper bound.
3. Keep an item as a candidate if no more of its indexed hashes are missing than the threshold allows. This filter
   has no false negatives.
4. Verify candidates against the exact shingle text.

Items shorter than one shingle form one partition per word count, which is probed with document shingles of
that width.

Only built-in DataFrame functions are used. The corpus is never shuffled as long as the benchmark's measured size
is small enough to broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.corpus import row_key, sanitise_text, drop_by_row_keys
from vitrine.operators.joins import lookup_join, semi_join
from vitrine.operators.staging import StagedTable, stage_with_stats, stage

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    common_items: int = 16,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    ``n_shared`` is how many of the item's ``n_shingles`` appear in the document. Text is lowercased and tokenised
    into runs of letters and digits, so matching ignores case and punctuation. A hash found in more than
    ``common_items`` item sketches (e.g. from boilerplate) is indexed only for items with too few rarer hashes.

    An item shorter than one shingle is treated as a single shingle and matches any text containing its words
    consecutively. Null and empty texts match nothing, and long texts are searched in full. Duplicate rows count once.
    Rows with a null or duplicate id are each evaluated on their own text. Extra columns are ignored, and empty input
    returns no rows.
    """
    matches = _find_matches(docs, items, shingle_words, threshold, common_items)
    return matches.select(
        F.col("key.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        (F.col("n_shared") / F.col("size")).alias("containment"),
        "n_shared",
        F.col("size").alias("n_shingles"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    common_items: int = 16,
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, keeping all columns."""
    return drop_by_row_keys(
        docs,
        _find_matches(docs, items, shingle_words, threshold, common_items)
        .select("key")
        .distinct(),
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float, common_items: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    corpus = docs.select(row_key().alias("key"), sanitise_text().alias("text"))
    benchmark = items.select(
        row_key("item_id").alias("key"), sanitise_text().alias("text")
    )
    distinct_shingles = (
        _explode_shingles(benchmark, width)
        .select(F.col("key").alias("item"), "shingle", "hash")
        .distinct()
    )
    size_columns = {
        "size": F.count("*").over(Window.partitionBy("item")),
        "width": F.array_size(F.split("shingle", " ")),
    }
    item_shingles = stage(distinct_shingles.withColumns(size_columns))
    index = stage_with_stats(_index(item_shingles, threshold, common_items))
    lookup_filters = _build_lookup_filters(index.rows) or {width: F.lit(False)}
    candidates = stage(_candidates(corpus, index, lookup_filters))

    candidate_docs = semi_join(corpus, candidates, ["key"])
    doc_shingles = reduce(
        DataFrame.union,
        (
            _explode_shingles(candidate_docs, shingle_width).select("key", "shingle")
            for shingle_width in lookup_filters
        ),
    )
    matched_shingles = semi_join(doc_shingles, item_shingles, ["shingle"])
    candidate_shingles = lookup_join(
        candidates, item_shingles.drop("hash", "width"), ["item"]
    )
    shared_shingles = candidate_shingles.join(
        matched_shingles.distinct(), ["key", "shingle"], "left_semi"
    )
    shared_counts = shared_shingles.groupBy("key", "item", "size").agg(
        F.count("*").alias("n_shared")
    )
    return shared_counts.filter(
        F.col("n_shared") >= _min_shared_shingles(F.col("size"), threshold)
    )


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return the minimum shingle count that meets the threshold, with a tolerance for float products that round up."""
    return F.ceil(size * threshold - 1e-9)


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode each text into one row per ``shingle``, with its ``key``, ``hash`` and text ``length`` in shingles."""
    words = F.array_remove(F.split(F.lower("text"), NON_WORD_PATTERN), "")
    # Use a generator so that key and words are evaluated once per text rather than once per shingle.
    tokenised = df.select(F.inline(F.array(F.struct("key", words.alias("words")))))
    num_shingles = F.greatest(F.array_size("words") - width + 1, F.lit(1))
    tokens = [
        F.col("word"),
        *(F.get("words", F.col("place") + offset) for offset in range(1, width)),
    ]
    return (
        tokenised.select("*", F.posexplode("words").alias("place", "word"))
        .filter(F.col("place") < num_shingles)
        .withColumns(
            {
                "length": num_shingles,
                "shingle": F.concat_ws(" ", *tokens),
                "hash": F.xxhash64(*tokens),
            }
        )
        .select("key", "length", "shingle", "hash")
    )


def _index(item_shingles: DataFrame, threshold: float, common_items: int) -> DataFrame:
    """Build an inverted index of sketch hashes, with each item's ``width`` and ``partition``.

    ``hits`` is the minimum number of hash matches for a candidate, and ``needed`` is the minimum number of shared
    shingles for a match.
    """
    item_window = Window.partitionBy("item")
    size = F.col("size")
    partitioned = item_shingles.withColumns(
        {
            "partition": F.length(F.bin(size)),
            "needed": _min_shared_shingles(size, threshold),
        }
    )
    max_size = F.pow(2, "partition") - 1
    sketch_length = F.ceil(
        1.5 * (max_size - _min_shared_shingles(max_size, threshold) + 1)
    )
    ranked = partitioned.withColumn(
        "rank", F.row_number().over(item_window.orderBy("hash", "shingle"))
    )
    sketches = stage(ranked.filter(F.col("rank") <= sketch_length).drop("shingle"))

    max_missing = size - F.col("needed")
    common_hashes = (
        sketches.groupBy("hash").count().filter(F.col("count") > common_items)
    )
    rarity_rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("count"), "rank")
    )
    min_hits = F.count("*").over(item_window) - max_missing
    return (
        lookup_join(sketches, common_hashes, ["hash"], "left")
        .withColumn("rank", rarity_rank)
        .filter(F.isnull("count") | (F.col("rank") <= max_missing + 1))
        .select(
            "hash",
            "item",
            "width",
            "partition",
            "needed",
            min_hits.alias("hits"),
            "rank",
        )
    )


def _build_lookup_filters(index: DataFrame) -> dict[int, Column]:
    """Map each indexed shingle width to a predicate that selects the document shingles to look up."""
    # Small enough to collect: one row per power of two, plus one per short-item width.
    partitions = (
        index.groupBy("width", "partition")
        .agg(F.min("needed"), F.max("hash"))
        .collect()
    )
    filters = {}
    for width, _, min_shared, max_hash in sorted(partitions):
        filters[width] = filters.get(width, F.lit(False)) | (
            F.col("length") >= min_shared
        ) & (F.col("hash") <= max_hash)
    return filters


def _candidates(
    corpus: DataFrame, index: StagedTable, lookup_filters: dict[int, Column]
) -> DataFrame:
    sketches = (
        _explode_shingles(corpus, width).filter(predicate)
        for width, predicate in lookup_filters.items()
    )
    doc_hashes = reduce(DataFrame.union, sketches).select("key", "length", "hash")
    return (
        lookup_join(doc_hashes, index, ["hash"])
        .filter(F.col("length") >= F.col("needed"))
        .groupBy("key", "item", "hits")
        .agg(F.array_size(F.collect_set("rank")).alias("found"))
        .filter(F.col("found") >= F.col("hits"))
        .select("key", "item")
    )
