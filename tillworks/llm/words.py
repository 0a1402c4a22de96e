"""Vectorized word tokenization and n-gram hashing for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillworks.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_numpy,
)

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text `i` has the words `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return to_numpy(self._encoded.indices)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-word `weights` for each text."""
        return np.bincount(self.owners, weights, len(self.counts))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the n-grams given by `starts` and `lengths` as space-separated strings."""
        return join_words(self.values.take(concat_ranges(starts, lengths)), lengths)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit hash of each n-gram that depends only on its words.

        Uses a polynomial rolling hash over the word hashes, so cost is independent of length.
        """
        prefix_sums, inverse_powers = self._polynomial
        return mix_hashes(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.values), base, np.uint64))

        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(
            hash_strings(self.distinct)[self.codes] * powers(_BASE), out=prefix_sums[1:]
        )
        return prefix_sums, powers(pow(_BASE, -1, 2**64))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_word = to_numpy(pc.binary_length(values)) > 0
    return Words(
        values.filter(is_word), lengths_to_offsets(is_word)[to_numpy(parts.offsets)]
    )


def split_lower_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then tokenize with `split_words`."""
    return split_words(pc.ascii_lower(texts))


def join_words(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive words with single spaces, using `counts[i]` words for text `i`."""
    return pc.binary_join(
        to_list_array(values, lengths_to_offsets(counts)), pa.scalar(" ", values.type)
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw_bytes = to_numpy(values.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = hashes.view(np.uint64) + np.uint64(_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(_FIRST_MIXER)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(_SECOND_MIXER)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)
