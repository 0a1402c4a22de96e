"""Benchmark contamination detection for short items in long documents, without Python UDFs.

A document is contaminated if it contains most of a benchmark item's word shingles. The Jaccard
similarity of such a pair is tiny, so matching uses containment instead: each hash in an item's
bottom-k MinHash sketch appears in the document with probability equal to the containment,
regardless of document length.

Items are bucketed by size, and each bucket's sketch length slightly exceeds the number of missing
shingles allowed for its largest item. The sketch therefore has no false negatives, and documents
that only share a phrase with an item rarely become candidates. Candidates are then verified against
the full shingle sets, so the result is exact.

This holds for any choice of sketch shingles, so common shingles, such as question template
boilerplate, are ranked last: each would cause a many-to-many join between items and documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.documents import (
    select_key_and_text,
    row_key,
    split_on,
    text_or_empty,
    anti_join_rejected,
)
from tillworks.operators.joins import broadcast_if_small, lookup, probably_among
from tillworks.sources.scratch import Workspace

# Matching ignores case and punctuation, since both tend to change when an item is quoted.
SEPARATOR = r"[^a-z\p{L}\p{M}\p{N}]"

# Sketches are sized so that a true match produces at least this many hits.
GUARANTEED_HITS = 4

# Shingles shared by more than this many items are treated as boilerplate and ranked last.
COMMON_SHINGLE_ITEM_THRESHOLD = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find documents that contain at least `min_percent` of a benchmark item's distinct shingles.

    `benchmark` has `item_id` and `text` columns. Returns one row per matching document and item:
    `key`, `item_id`, the item's `n_shingles`, the overlap `n_shared`, and their ratio `containment`.

    Items shorter than one shingle must match in full. Null texts and texts without words never
    match, on either side. Duplicate rows count once, and null ids are preserved.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the percentage must be above 0 and at most 100"
        )
    texts = select_key_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.store(_prepare_benchmark_items(benchmark, shingle_words))
        widths = [width for (width,) in items.select("width").distinct().collect()]
        shingles = workspace.store(_item_shingles(items, min_percent))
        sketches = workspace.store(_build_sketches(shingles))
        candidates = workspace.store(
            _candidates(_find_sketch_hits(texts, sketches, widths))
        )
        candidate_docs = broadcast_if_small(candidates.select("key"))
        candidate_docs = workspace.store(
            texts.join(candidate_docs, "key", "left_semi").distinct()
        )
        leaks = _verify_candidates(candidates, candidate_docs, shingles, widths)
        return workspace.keep(
            lookup(leaks, items.select("item", "item_id"), "item").select(
                "key",
                "item_id",
                "n_shingles",
                "n_shared",
                (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    return anti_join_rejected(
        docs, find_leaks(docs, benchmark, shingle_words, min_percent), row_key()
    )


def _split_words() -> Column:
    return split_on(F.lower(text_or_empty()), SEPARATOR).alias("words")


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return deduplicated items with their `words`, shingle `width` and surrogate key `item`."""
    items = (
        benchmark.select("item_id", _split_words())
        .filter(F.size("words") > 0)
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    return items.withColumns({"width": width, "item": F.monotonically_increasing_id()})


def _explode_shingles(df: DataFrame, max_width: int) -> DataFrame:
    """Explode `words` into one row per `shingle` of `width` words, along with its `hash`."""
    words = F.col("words")
    width = F.col("width")
    start = F.col("start")
    last_start = F.size(words) - width
    # An inner explode would make Spark split each text twice, once just to filter out empty arrays.
    starts = F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    word_cols = [
        F.when(width > offset, F.get(words, start + offset))
        for offset in range(max_width)
    ]
    columns = {"shingle": F.concat_ws(" ", *word_cols), "hash": F.xxhash64(*word_cols)}
    return df.withColumn("start", starts).filter(start.isNotNull()).withColumns(columns)


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    width = F.explode(F.lit(widths).cast("array<int>")).alias("width")
    return _explode_shingles(
        texts.select("key", _split_words()).select("*", width), max(widths, default=1)
    )


def _item_shingles(items: DataFrame, min_percent: int) -> DataFrame:
    """Return each item's distinct shingles, ranked by hash, with its size-dependent thresholds."""
    max_width = items.agg(F.max("width")).first()[0] or 1
    item_window = Window.partitionBy("item")
    item_size = F.count("*").over(item_window)
    bucket_upper_bound = F.pow(2, F.ceil(F.log2(item_size)))

    def max_misses(n_shingles: Column) -> Column:
        return F.floor(n_shingles * (100 - min_percent) / 100)

    shingles = (
        _explode_shingles(items, max_width).select("item", "shingle", "hash").distinct()
    )
    item_counts = shingles.groupBy("hash").agg(F.count("*").alias("n_items"))
    common_shingles = item_counts.filter(
        F.col("n_items") > COMMON_SHINGLE_ITEM_THRESHOLD
    )
    return lookup(shingles, common_shingles, "hash").withColumns(
        {
            "rank": F.row_number().over(
                item_window.orderBy(F.zeroifnull("n_items"), "hash", "shingle")
            ),
            "n_shingles": item_size,
            "may_miss": max_misses(item_size),
            "sketch_length": F.least(
                item_size, max_misses(bucket_upper_bound) + GUARANTEED_HITS
            ),
        }
    )


def _build_sketches(shingles: DataFrame) -> DataFrame:
    min_hits = (F.col("sketch_length") - F.col("may_miss")).alias("min_hits")
    bottom_k = shingles.filter(F.col("rank") <= F.col("sketch_length"))
    return bottom_k.select("hash", "item", "rank", min_hits)


def _find_sketch_hits(
    texts: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Join document shingles to the sketches, filtering out most non-matches before any shuffle."""
    hashes = _document_shingles(texts, widths).select("key", "hash")
    return probably_among(hashes, sketches, "hash").join(
        broadcast_if_small(sketches), "hash"
    )


def _candidates(hits: DataFrame) -> DataFrame:
    hit_counts = hits.groupBy("key", "item", "min_hits").agg(
        F.count_distinct("rank").alias("n_hits")
    )
    return hit_counts.filter(F.col("n_hits") >= F.col("min_hits")).select("key", "item")


def _verify_candidates(
    candidates: DataFrame,
    candidate_docs: DataFrame,
    shingles: DataFrame,
    widths: list[int],
) -> DataFrame:
    expected_shingles = candidates.join(shingles, "item")
    doc_shingles = probably_among(
        _document_shingles(candidate_docs, widths), shingles, "hash"
    )
    return (
        expected_shingles.join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "n_shingles", "may_miss")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shingles") - F.col("n_shared") <= F.col("may_miss"))
    )
