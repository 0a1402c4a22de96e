"""Remove spans that already occur in an earlier document, using seed-and-extend matching.

Winnowing selects one short anchor from every window of words: the one with the smallest hash. The
selection depends only on the window, so identical windows have identical anchors, and adjacent
windows usually share one: there is about one anchor per eighteen words. An anchor's span (the
`stretch` column) is the run of windows that selected it.

Documents are joined on their anchors, each to the earliest document containing the anchor, so even
a passage found in a third of the corpus produces only one pair per copy. Each such seed is extended
word by word in both directions. A window that the extension does not cover is not in the earliest
document, but two later documents may share it. It becomes a seed of its own, which already has the
minimum match length and needs no extension.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    add_package_to_worker_path,
    to_numpy,
)
from tillworks.llm.documents import (
    KEY_TYPE,
    select_key_and_text,
    row_key,
    text_or_empty,
)
from tillworks.llm.words import Words, join_words, split_words
from tillworks.operators.joins import lookup
from tillworks.sources.scratch import Workspace

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

_ANCHOR_SCHEMA = (
    f"key {KEY_TYPE}, anchor BIGINT, starts ARRAY<INT>, lead INT, length INT"
)
_SEED_SCHEMA = f"""
    key {KEY_TYPE}, anchor BIGINT, starts ARRAY<INT>, lead INT, source_id BIGINT, stretch STRING"""
_MATCH_SCHEMA = f"""
    key {KEY_TYPE}, starts ARRAY<INT>, offset INT, length INT, source_id BIGINT, window BIGINT"""
_RESULT_SCHEMA = f"""
    key {KEY_TYPE}, n_words BIGINT, n_removed BIGINT, text STRING,
    repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"""


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each input row yields a
    row with its `key`, `n_words`, `n_removed`, the remaining words joined by spaces as `text`, and
    the maximal removed word ranges as `repeats`. `anchor_words` affects only performance.

    Duplicates are detected in the input, not in the text left after removal. A null text has no
    words. A span is not removed for recurring under the same id, so duplicate rows do not affect
    each other. Rows with a null id are excluded from matching.
    """
    texts = select_key_and_text(docs)
    repeats = _find_duplicate_spans(texts, min_words, anchor_words)
    return map_slices(
        texts.join(repeats, "key", "left"), _remove_duplicate_words, _RESULT_SCHEMA
    )


def strip_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove the same words as `remove_duplicate_spans`, preserving all rows and columns.

    Each word is removed with its trailing whitespace; all other whitespace is preserved. `n_chars`,
    if present, is recomputed. Rows with no duplicate spans, including null texts, are unchanged.
    """
    repeats = _find_duplicate_spans(select_key_and_text(docs), min_words, anchor_words)
    joined = docs.select(row_key(), F.struct("*").alias("row")).join(
        repeats, "key", "left"
    )
    add_package_to_worker_path(docs.sparkSession)
    affected_text = F.when(F.isnotnull("repeats"), text_or_empty("row.text"))
    stripped = joined.select(
        "row",
        F.arrow_udf(_strip_ranges_batch, "string")(affected_text, "repeats").alias(
            "text"
        ),
    )
    row = F.col("row")
    updates = {"text": F.col("text"), "n_chars": F.length("text")}
    for name, dtype in docs.dtypes:
        if name in updates:
            row = row.withField(
                name, F.coalesce(updates[name].cast(dtype), f"row.{name}")
            )
    return stripped.select(row.alias("row")).select("row.*")


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if min_words < 1 or anchor_words < 1:
        raise ValueError("repeats and anchors need at least one word")
    anchor_words = min(anchor_words, min_words)
    texts_with_id = texts.filter(F.isnotnull("key.doc_id"))
    with Workspace(texts.sparkSession) as workspace:
        anchors = map_slices(
            texts_with_id,
            lambda batch: _winnow(batch, min_words, anchor_words),
            _ANCHOR_SCHEMA,
        )
        candidates = texts_with_id.dropDuplicates(["key"]).join(
            _find_shared_anchors(workspace.store(anchors)), "key"
        )
        seeds = workspace.store(
            map_slices(candidates, _extract_seed_spans, _SEED_SCHEMA)
        )
        matches = map_slices(
            _join_source_spans(seeds),
            lambda batch: _extend_matches(batch, min_words),
            _MATCH_SCHEMA,
            "stretch",
        )
        return workspace.keep(_collect_duplicate_ranges(workspace.store(matches)))


def _winnow(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    """Return one row per distinct span of a text, with its `starts` and anchor offset (`lead`)."""
    words = split_words(batch["text"])
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    hashes = words.hashes(np.arange(len(words.values) - anchor_words + 1), anchor_words)
    anchor_positions = _sliding_argmin(hashes, min_words - anchor_words + 1)[
        window_starts
    ]
    run_offsets = find_run_offsets(anchor_positions)
    starts = window_starts[run_offsets[:-1]]
    anchor_positions = anchor_positions[run_offsets[:-1]]
    lengths = np.diff(run_offsets) + min_words - 1

    text_indices = words.owners[starts]
    span_hashes = words.hashes(starts, lengths)
    order = np.lexsort((span_hashes, text_indices))
    run_offsets = find_run_offsets(text_indices[order], span_hashes[order])
    first_indices = order[run_offsets[:-1]]
    return {
        "key": batch["key"].take(text_indices[first_indices]),
        "anchor": hashes[anchor_positions[first_indices]],
        "starts": to_list_array(
            (starts - words.offsets[text_indices])[order], run_offsets
        ),
        "lead": (anchor_positions - starts)[first_indices],
        "length": lengths[first_indices],
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width`, by the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _with_source_id(df: DataFrame, seed_col: str) -> DataFrame:
    """Keep rows whose `seed_col` occurs under multiple ids, adding the smallest as `source_id`."""
    id_aggs = [
        F.min("key.doc_id").alias("source_id"),
        F.max("key.doc_id").alias("last_id"),
    ]
    sources = (
        df.groupBy(seed_col).agg(*id_aggs).filter(F.col("source_id") < F.col("last_id"))
    )
    return lookup(df, sources.drop("last_id"), seed_col, "inner")


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    seed = F.struct("starts", "length", "anchor", "lead", "source_id")
    seeds = F.sort_array(F.collect_set(seed)).alias("seeds")
    return _with_source_id(anchors, "anchor").groupBy("key").agg(seeds)


def _extract_seed_spans(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    seeds = batch["seeds"].flatten()
    text_indices = _parent_indices(batch["seeds"])
    starts = seeds.field("starts")
    first_starts = to_numpy(starts.values)[to_numpy(starts.offsets)[:-1]]
    return {
        "key": batch["key"].take(text_indices),
        **{
            name: seeds.field(name)
            for name in ("anchor", "starts", "lead", "source_id")
        },
        "stretch": words.joined(
            words.offsets[text_indices] + first_starts, to_numpy(seeds.field("length"))
        ),
    }


def _join_source_spans(seeds: DataFrame) -> DataFrame:
    """Join each span to the first span with the same anchor in the earliest document."""
    first_span = F.min(F.struct("starts", "key", "lead", "stretch")).alias("source")
    sources = (
        seeds.filter(F.col("key.doc_id") == F.col("source_id"))
        .groupBy("anchor")
        .agg(first_span)
    )
    is_source = (F.col("key") == F.col("source.key")) & (
        F.col("starts") == F.col("source.starts")
    )
    return lookup(seeds, sources, "anchor", "inner").filter(~is_source)


def _extend_matches(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Return matches of at least `min_words`, followed by the unmatched windows and their hashes."""
    n_pairs, source = len(batch), batch["source"]
    words = split_words(pa.concat_arrays([batch["stretch"], source.field("stretch")]))
    anchor_offsets = np.stack([to_numpy(batch["lead"]), to_numpy(source.field("lead"))])
    anchor_positions = words.offsets[:-1].reshape(2, n_pairs) + anchor_offsets
    lengths = words.counts.reshape(2, n_pairs)
    n_left = _count_matching_words(
        words.codes, anchor_positions - 1, -1, anchor_offsets.min(axis=0)
    )
    n_right = _count_matching_words(
        words.codes, anchor_positions, 1, (lengths - anchor_offsets).min(axis=0)
    )
    starts = anchor_offsets[0] - n_left
    ends = anchor_offsets[0] + n_right
    matched_indices = np.flatnonzero(ends - starts >= min_words)

    n_windows = lengths[0] - min_words + 1
    pair_indices = np.repeat(np.arange(n_pairs), n_windows)
    offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
    is_unmatched = (offsets < starts[pair_indices]) | (
        offsets + min_words > ends[pair_indices]
    )
    pair_indices = pair_indices[is_unmatched]
    offsets = offsets[is_unmatched]
    hashes = words.hashes(words.offsets[pair_indices] + offsets, min_words)

    row_indices = np.concatenate([matched_indices, pair_indices])
    return {
        "key": batch["key"].take(row_indices),
        "starts": batch["starts"].take(row_indices),
        "offset": np.concatenate([starts[matched_indices], offsets]),
        "length": np.concatenate(
            [(ends - starts)[matched_indices], np.full(len(pair_indices), min_words)]
        ),
        "source_id": batch["source_id"].take(row_indices),
        "window": pa.concat_arrays(
            [pa.nulls(len(matched_indices), pa.int64()), pa.array(hashes)]
        ),
    }


def _count_matching_words(
    codes: np.ndarray, positions: np.ndarray, step: int, limits: np.ndarray
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, in the direction of `step`."""
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        candidate_codes, source_codes = codes[
            positions[:, active] + step * lengths[active]
        ]
        active = active[candidate_codes == source_codes]
        lengths[active] += 1
        active = active[lengths[active] < limits[active]]
    return lengths


def _collect_duplicate_ranges(matches: DataFrame) -> DataFrame:
    """Collect, per `key`, the possibly overlapping word ranges found in an earlier document."""
    is_window = F.isnotnull("window")
    windows = _with_source_id(matches.filter(is_window).drop("source_id"), "window")
    start = F.col("start") + F.col("offset")
    duplicate_range = F.struct(
        start.alias("start"), (start + F.col("length")).alias("end")
    )
    return (
        matches.filter(~is_window)
        .unionByName(windows)
        .filter(F.col("key.doc_id") > F.col("source_id"))
        .withColumn("start", F.explode("starts"))
        .groupBy("key")
        .agg(F.collect_list(duplicate_range).alias("repeats"))
    )


def _remove_duplicate_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    is_removed = _duplicate_word_mask(words, batch["repeats"])
    n_removed = words.total(is_removed).astype(np.int64)
    run_offsets = find_run_offsets(words.owners, is_removed)
    is_removed_run = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    ends = run_offsets[1:][is_removed_run]
    text_indices = words.owners[starts]
    text_offsets = words.offsets[text_indices]
    merged_ranges = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return {
        "key": batch["key"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "text": join_words(words.values.filter(~is_removed), words.counts - n_removed),
        "repeats": to_list_array(
            merged_ranges,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))),
        ),
    }


def _strip_ranges_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    return pa.array(
        map(_strip_ranges, texts.to_pylist(), repeats.to_pylist()), pa.string()
    )


def _strip_ranges(text: str | None, repeats: list[dict] | None) -> str | None:
    if not repeats:
        return None
    word_starts = [*(word.start() for word in _WORD_PATTERN.finditer(text)), len(text)]
    parts, cursor = [], 0
    for start, end in sorted(
        (word_starts[span["start"]], word_starts[span["end"]]) for span in repeats
    ):
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _duplicate_word_mask(words: Words, repeats: pa.ListArray) -> np.ndarray:
    text_offsets = words.offsets[_parent_indices(repeats)]
    ranges = repeats.flatten()
    start_counts, end_counts = [
        np.bincount(
            text_offsets + to_numpy(ranges.field(name)), minlength=len(words.values) + 1
        )
        for name in ("start", "end")
    ]
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _parent_indices(values: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(values)), to_numpy(values.value_lengths().fill_null(0))
    )
