"""Apply pretrained tokenizers once per distinct pre-token instead of once per occurrence.

A pre-token is a substring whose boundaries the tokenizer never merges across, so a text's token ids
are the concatenated ids of its pre-tokens. If no such boundaries are known for a tokenizer, each
whole text is treated as one pre-token, which is slower but gives the same result.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tillworks.llm.batches import lengths_to_offsets, concat_ranges, to_numpy
from tillworks.llm.vocabulary import Splitter
from tillworks.llm.words import Words, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker cache limit. Nothing is evicted: the earliest entries include all frequent words.
CACHE_BYTES = 32 * 1024**2

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PUNCTUATED_WORD_PATTERN = f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]+$"

# A fast path is used only if it matches the baseline tokenizer on these texts.
_PROBE_TEXTS = [
    " One  two,\tthree\r\nit's 42 \x0b\x0c e\u0301 \u0301a ",
    "a \u2581 b\u00a0 c   ",
    " ".join(f"Word{mark} word{mark * 3}" for mark in _TRAILING_PUNCTUATION),
    _LATIN_LETTERS,
    " ",
    "",
]


class Tokenizer:
    """An encoder and its pre-tokenizer, with a cache of token ids per pre-token.

    Set `detaches_marks` if the encoder never merges a Latin word with its trailing punctuation.
    """

    def __init__(
        self,
        encode: Callable[[str], Sequence[int]],
        split: Splitter,
        detaches_marks: bool = False,
    ):
        self.split = split
        self._encode = encode
        self._detaches_marks = detaches_marks
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def count(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of subword tokens in each pre-token."""
        return [len(self._encode(pre_token)) for pre_token in to_numpy(pre_tokens)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text offsets."""
        pre_tokens = self.split(texts)
        n_distinct = len(pre_tokens.distinct)
        parts = pa.concat_arrays(self._parts(pre_tokens.distinct)).dictionary_encode()
        packed = self._packed_ids(parts.dictionary.cast(pa.string())).take(
            parts.indices
        )
        packed = pc.binary_join_element_wise(
            packed[:n_distinct], packed[n_distinct:], b""
        )

        token_counts = to_numpy(pc.binary_length(packed)) // 4
        id_table = np.frombuffer(
            packed.buffers()[2] or b"", np.int32, token_counts.sum()
        )
        lengths = token_counts[pre_tokens.codes]
        token_ids = id_table[
            concat_ranges(lengths_to_offsets(token_counts)[pre_tokens.codes], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[pre_tokens.offsets]
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _parts(self, pre_tokens: pa.Array) -> list[pa.Array]:
        """Split pre-tokens into words and any trailing punctuation that can be encoded separately."""
        is_splittable = pc.match_substring_regex(pre_tokens, _PUNCTUATED_WORD_PATTERN)
        is_splittable = pc.and_(is_splittable, self._detaches_marks)
        words = pc.if_else(
            is_splittable, pc.ascii_rtrim(pre_tokens, _TRAILING_PUNCTUATION), pre_tokens
        )
        return [
            words,
            pc.utf8_ltrim(pc.if_else(is_splittable, pre_tokens, ""), _LATIN_LETTERS),
        ]

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        """Return each string's token ids, packed into bytes as 32-bit integers."""
        input_indices = to_numpy(pc.index_in(self._known, distinct).fill_null(-1))
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        new_ids = [
            array("i", self._encode(part)).tobytes() for part in to_numpy(cache_misses)
        ]
        all_ids = pa.concat_arrays([self._known_ids, pa.array(new_ids, pa.binary())])
        if self._known.nbytes + cache_misses.nbytes + all_ids.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                all_ids,
            )
        return all_ids.take(cache_indices)


class SharedTokenizer:
    """A tokenizer file, read on the driver and broadcast to the executors.

    Supports SentencePiece `.model` files and Hugging Face tokenizers `.json` files. A relative path
    is resolved against the directory in the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if file.suffix not in _LOADERS:
            raise ValueError(
                f"a tokenizer file must end in one of {sorted(_LOADERS)}: {path}"
            )
        self._file = spark.sparkContext.broadcast((file.suffix, file.read_bytes()))

    def load(self) -> Tokenizer:
        """Return this process's cached tokenizer instance."""
        return _load(*self._file.value)


@lru_cache(maxsize=1)
def _load(suffix: str, content: bytes) -> Tokenizer:
    """Load the fastest tokenizer variant that matches the baseline on the probe texts."""

    def encode_probes(tokenizer: Tokenizer) -> list[int]:
        return tokenizer.encode(pa.array(_PROBE_TEXTS), end_id=-1)[0].tolist()

    baseline, *fast_paths = _LOADERS[suffix](content)
    return next(
        (
            variant
            for variant in reversed(fast_paths)
            if encode_probes(variant) == encode_probes(baseline)
        ),
        baseline,
    )


def _load_json(content: bytes) -> Iterator[Tokenizer]:
    """Yield the baseline tokenizer, then candidate fast paths from slowest to fastest."""
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return hf_tokenizer.encode(text, add_special_tokens=False).ids

    yield Tokenizer(encode, _no_split)
    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        token.split() != [token]
        or not token.strip(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
        for token in added_tokens
    ):
        return
    yield Tokenizer(encode, split_words)
    if not hf_tokenizer.normalizer or not hf_tokenizer.pre_tokenizer:
        return

    # Normalizing and pre-tokenizing a word costs more than the subword merges. Words of only Latin
    # letters are preprocessed with a per-character translation table and passed directly to the model.
    def preprocess(char: str) -> str:
        parts = hf_tokenizer.pre_tokenizer.pre_tokenize_str(
            hf_tokenizer.normalizer.normalize_str(char)
        )
        return "".join(part for part, _ in parts)

    translation_table = [preprocess(chr(code)) for code in range(0x100)]
    is_latin_word = re.compile(f"[{_LATIN_LETTERS}]+").fullmatch
    tokenize = hf_tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        return (
            [token.id for token in tokenize(word.translate(translation_table))]
            if is_latin_word(word)
            else encode(word)
        )

    yield Tokenizer(encode_word, split_words, detaches_marks=True)


def _load_sentencepiece(content: bytes) -> Iterator[Tokenizer]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    yield Tokenizer(processor.encode, _no_split)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
        yield Tokenizer(processor.encode, _split_before_spaces)


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


def _no_split(texts: pa.Array) -> Words:
    return Words(texts, np.arange(len(texts) + 1))


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split on the first space of each run and drop it, since SentencePiece prepends one itself.

    A space that is a text's first or last character is kept, since an empty string gets no prefix.
    """
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    offsets = lengths_to_offsets(to_numpy(pc.binary_length(texts)))
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, offsets[-1])
    is_nonempty = np.diff(offsets) > 0
    first_indices = offsets[:-1][is_nonempty]
    last_indices = offsets[1:][is_nonempty] - 1
    is_space = data == ord(" ")
    is_delimiter = is_space & ~np.roll(is_space, 1)
    is_delimiter[first_indices] = is_delimiter[last_indices] = False
    is_start = np.roll(is_delimiter, 1)
    is_start[first_indices] = True
    value_bytes = data[~is_delimiter]
    value_offsets = np.append(
        np.flatnonzero(is_start[~is_delimiter]), len(value_bytes)
    ).astype(np.int32)
    values = pa.StringArray.from_buffers(
        len(value_offsets) - 1, pa.py_buffer(value_offsets), pa.py_buffer(value_bytes)
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_start), offsets))
