"""Test that sequence packing preserves all tokens, respects capacity and leaves little slack."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import product
from math import ceil
from random import Random

import pytest

from tests.helpers import to_multiset, create_df
from tests.llm.corpora import create_documents_df, generate_text
from tillworks.llm.bin_slack import solve_subset_sum, plan_bins
from tillworks.llm.documents import read_table
from tillworks.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillworks.llm.queries import TRAINING_TOKENIZER, packed_pieces


def total(length_counts):
    return sum(length * count for length, count in length_counts.items())


def count_gapless_sequences(pieces, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_solution_is_optimal(seed):
    rng = Random(seed)
    histogram = {length: rng.randrange(5) for length in rng.sample(range(5, 60), 5)}
    capacity = rng.randrange(120)
    combinations = product(*[range(count + 1) for count in histogram.values()])
    sums = [total(dict(zip(histogram, counts))) for counts in combinations]
    solution = solve_subset_sum(histogram, capacity)
    assert total(solution) == max(
        s for s in sums if s <= capacity
    ) and solution <= Counter(histogram)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert sum(pattern.n_bins for pattern in plan_bins({4: 2, 3: 4}, capacity=10)) == 2


def test_packs_billions_of_pieces_with_few_patterns_and_little_slack():
    rng = Random(0)
    lengths = Counter(
        int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(100_000)
    )
    histogram = {
        length: n * 10**5 + rng.randrange(10**5) for length, n in lengths.items()
    }
    patterns = list(plan_bins(histogram, 4096))
    packed_counts = Counter()
    for length_counts, n_bins in patterns:
        assert total(length_counts) <= 4096
        packed_counts.update(
            {length: count * n_bins for length, count in length_counts.items()}
        )
    assert packed_counts == histogram and len(patterns) < 2 * 4096
    assert (
        sum(pattern.n_bins for pattern in patterns) <= 1.001 * total(histogram) / 4096
    )


@pytest.mark.parametrize("corpus", ["medium_dir", "odd_corpus", "empty_corpus"])
def test_every_piece_is_packed_exactly_once(spark, request, encode, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in (
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = encode(text)
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, piece_index, start, len(chunk), checksum))
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert to_multiset(*[piece[:5] for piece in pieces]) == to_multiset(*expected)
    min_sequences = ceil(sum(piece.length for piece in pieces) / 4096)
    assert count_gapless_sequences(pieces, 4096) <= min_sequences + 1


def test_packing_round_trips_documents_with_mostly_equal_lengths(spark, encode):
    texts = ["the same three"] * 150 + [
        generate_text(seed % 7, seed) for seed in range(50)
    ]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, enumerate(texts)), TRAINING_TOKENIZER, 32, end_id=1
    )
    actual = {}
    for _, ids, doc_ids, offsets in assemble_sequences(
        pack_pieces(pieces, 32)
    ).collect():
        ids = [token for (token,) in struct.iter_unpack("<I", ids)]
        assert len(ids) <= 32
        actual |= {
            doc_id: ids[start:end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
        }
    assert actual == dict(enumerate(map(encode, texts)))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises_value_error(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(create_df(spark, "length BIGINT", [(5,), (length,)]), 10)
