"""Pack documents into as few training sequences as possible, splitting only those over capacity.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that a
training data loader memory-maps.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_slices, lengths_to_offsets, concat_ranges
from tillworks.llm.bin_slack import BinPattern, plan_bins
from tillworks.llm.documents import doc_id, text_or_empty
from tillworks.llm.tokenizer import SharedTokenizer
from tillworks.operators.ordered import running_totals
from tillworks.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize every row, append `end_id`, and split the ids into pieces of at most `capacity`.

    The result has `doc_id`, a zero-based `piece` index, its `start` in the document, `length` and
    `ids`. Only a document's last piece can be shorter than `capacity`. A null or empty text yields
    just `end_id`. Duplicate rows and rows with a null id are processed like any other.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.load().encode(batch["text"], end_id)
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        byte_offsets = lengths_to_offsets(lengths * TOKEN_ID_DTYPE.itemsize)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(ids.astype(TOKEN_ID_DTYPE)),
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }

    return map_slices(
        docs.select(doc_id(), text_or_empty()), tokenize_and_split, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled without gaps. The packing is planned for the whole
    corpus at once from a histogram of piece lengths, so the plan has at most a few rows per
    possible length. Each piece is then matched to a slot by its rank among pieces of equal length.
    Ranks are computed in slices, so any number of pieces can share a length. Pieces of equal length
    are interchangeable; their slot assignment may differ between runs.
    """
    spark = pieces.sparkSession
    row = F.struct(
        *[f"`{name}`" for name in pieces.drop("sequence_id", "offset").columns]
    )
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(pieces.select(row_id, "length", row.alias("row")))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(materialized.groupBy(length).count().collect())
    plan = np.array([*_iter_slots(plan_bins(histogram, capacity))], np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, plan.T))))

    unit_counts = materialized.select("number", "length", F.lit(1).alias("pieces"))
    ranked = running_totals(unit_counts, ["length"], ["number"], ["pieces"])
    slot_index = F.col("pieces_before") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("n_pieces")))
        .select(
            "number",
            (F.col("first_sequence") + F.floor(slot_index / per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot_index % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )
    return materialized.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _iter_slots(patterns: Iterable[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank_by_length: dict[int, int] = {}
    sequence_id = 0
    for length_counts, n_bins in patterns:
        offset = 0
        for length, count in length_counts.items():
            rank = next_rank_by_length.get(length, 0)
            yield length, rank, count * n_bins, count, sequence_id, offset
            next_rank_by_length[length] = rank + count * n_bins
            offset += count * length
        sequence_id += n_bins
