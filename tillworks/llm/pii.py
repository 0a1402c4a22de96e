"""Detect and mask PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Rules match the standard formats. A character-level tagger also scans the full text and adds what
they miss: accented or obfuscated addresses, local phone numbers, IPv6, and mistyped card numbers.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, make_batched_udf, map_slices, to_numpy
from tillworks.llm.documents import doc_id, text_or_empty
from tillworks.llm.pii_labels import label_passages
from tillworks.llm.pii_rules import PII_KINDS, Span, match_rules
from tillworks.llm.tagger import PADDING, Tagger, to_symbols, to_tags, train_tagger
from tillworks.sources.scratch import Workspace

TRAINING_WINDOW = 88

_SPAN_FIELDS = "kind: STRING, start: INT, end: INT"


def label_corpus(docs_df: DataFrame, max_passages: int = 8192) -> DataFrame:
    """Sample about `max_passages` training rows of `text` and `spans`, evenly across documents."""
    n_docs = docs_df.count()
    passages_per_doc = ceil(max_passages / max(1, n_docs))

    def label_batch(batch: pa.RecordBatch) -> Columns:
        samples = zip(to_numpy(batch["text"]), batch["lot"].to_pylist())
        rows = [
            row
            for text, seed in samples
            for row in label_passages(text, passages_per_doc, Random(seed))
        ]
        return {
            "text": [text for text, _ in rows],
            "spans": [spans for _, spans in rows],
        }

    sampled_df = _sample_by_hash(
        docs_df.select(doc_id(), text_or_empty()), max_passages / max(1, n_docs)
    )
    return map_slices(
        sampled_df, label_batch, f"text STRING, spans ARRAY<STRUCT<{_SPAN_FIELDS}>>"
    )


def fit_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_windows: int = 8192,
    steps: int = 600,
) -> Tagger:
    """Train a tagger on rows of `text` and `spans`, each span with `kind`, `start` and `end`.

    Texts are split into short windows, and at most `max_windows` are sampled and collected to the
    driver. Null texts, incomplete spans and spans whose kind is not in `kinds` are ignored.
    """

    def split_into_windows(batch: pa.RecordBatch) -> Columns:
        rows = zip(to_numpy(batch["text"]), batch["spans"].to_pylist())
        return {
            "window": [
                window
                for text, spans in rows
                for window in _iter_training_windows(text, spans, kinds)
            ]
        }

    with Workspace(labelled_df.sparkSession) as workspace:
        windows_df = workspace.store(
            map_slices(
                labelled_df.select(text_or_empty(), "spans"),
                split_into_windows,
                "window BINARY",
            )
        )
        sampled_df = _sample_by_hash(
            windows_df, 1.2 * max_windows / max(1, windows_df.count())
        )
        rows = sampled_df.orderBy("lot").limit(max_windows).collect()
    data = np.frombuffer(b"".join(row.window for row in rows), np.uint8)
    symbols, tags = data.reshape(-1, 2, TRAINING_WINDOW).swapaxes(0, 1)
    return train_tagger(symbols, tags, tuple(kinds), steps)


def detect_pii(docs_df: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add or replace a `spans` column with each match's `kind`, `start`, `end` and `by_rule`.

    Offsets are in code points, and spans are sorted by kind and start. The result includes all rule
    matches, plus tagger spans that do not overlap them. Null or empty text has no spans. Rows are
    processed independently, regardless of id. If `tagger` is omitted, one is trained on the input.
    """
    broadcast_tagger = docs_df.sparkSession.sparkContext.broadcast(
        tagger or fit_tagger(label_corpus(docs_df))
    )

    def detect_batch(texts: pa.Array) -> list[list[tuple]]:
        strings = to_numpy(texts)
        return list(
            map(
                _combine_spans,
                map(match_rules, strings),
                broadcast_tagger.value.find(strings),
            )
        )

    detect_udf = make_batched_udf(
        docs_df.sparkSession,
        detect_batch,
        f"ARRAY<STRUCT<{_SPAN_FIELDS}, by_rule: BOOLEAN>>",
    )
    return docs_df.withColumn("spans", detect_udf(text_or_empty()))


def mask_personal_data(docs_df: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace all PII detected by the rules or the tagger with placeholders such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. `n_chars`, if present, is updated to match
    the masked text. Rows with no detected PII, including those with null text, are unchanged.
    """
    broadcast_tagger = docs_df.sparkSession.sparkContext.broadcast(
        tagger or fit_tagger(label_corpus(docs_df))
    )

    def mask_batch(texts: pa.Array) -> list[str | None]:
        strings = to_numpy(texts)
        predictions = zip(strings, broadcast_tagger.value.find(strings))
        return [
            _mask_spans(text, match_rules(text) + tagged)
            for text, tagged in predictions
        ]

    masked_text = make_batched_udf(docs_df.sparkSession, mask_batch, "STRING")(
        text_or_empty()
    )
    updates = {"text": masked_text, "n_chars": F.length(masked_text)}
    dtypes = dict(docs_df.dtypes)
    return docs_df.withColumns(
        {
            name: F.coalesce(col.cast(dtypes[name]), name)
            for name, col in updates.items()
            if name in dtypes
        }
    )


def _sample_by_hash(df: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample about `fraction` of the rows by a row hash, added as `lot`."""
    hashed_df = df.withColumn("lot", F.pmod(F.xxhash64(*df.columns), F.lit(2**52)))
    return hashed_df.filter(F.col("lot") < fraction * 2**52)


def _iter_training_windows(
    text: str, spans: list[dict] | None, kinds: Sequence[str]
) -> Iterator[bytes]:
    """Yield each training window of a text, encoded as its symbols followed by their tags."""
    labels = [
        Span(span["kind"], span["start"], span["end"]) for span in spans or [] if span
    ]
    labels = [span for span in labels if span.kind in kinds and None not in span]
    padded = text.ljust(TRAINING_WINDOW, PADDING)
    symbols_and_tags = np.stack(
        [to_symbols(padded), to_tags(len(padded), labels, kinds)]
    )
    for start in range(0, len(text), TRAINING_WINDOW):
        start = min(start, len(padded) - TRAINING_WINDOW)
        yield symbols_and_tags[:, start : start + TRAINING_WINDOW].tobytes()


def _combine_spans(ruled: list[Span], tagged: list[Span]) -> list[tuple]:
    rule_offsets = {offset for span in ruled for offset in range(span.start, span.end)}
    tagger_only = [
        span for span in tagged if rule_offsets.isdisjoint(range(span.start, span.end))
    ]
    spans = [(*span, True) for span in ruled] + [(*span, False) for span in tagger_only]
    return sorted(spans, key=lambda span: ((*PII_KINDS, span[0]).index(span[0]), span))


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Return the text with spans replaced by placeholders, or None if there are no spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
