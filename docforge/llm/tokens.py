"""Token counting and encoding with a byte-level BPE vocabulary in tiktoken's rank format."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName
from docforge.llm.shingles import Ragged, iter_slices, text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words with more characters than this are encoded in chunks of this length to avoid a stack
# overflow in the regex engine.
MAX_WORD_LENGTH = 100_000

_SLICE_BYTES = 16 * 2**20


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return a dictionary of distinct words, and each text as a row of dictionary indices.

    Texts are split before each space with a visible ASCII character on at least one side.
    `SPLIT_PATTERN` always splits there too, so each distinct word needs to be encoded only once.
    """
    data, offsets = text_bytes(texts)
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_split[offsets - 1] = False
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    indices = Ragged(encoded.indices.to_numpy(), np.searchsorted(splits, offsets))
    return encoded.dictionary.to_numpy(zero_copy_only=False), indices


def _encode_word(word: str, encoding: tiktoken.Encoding) -> list[int]:
    if len(word) <= MAX_WORD_LENGTH:
        return encoding.encode_ordinary(word)
    chunks = (
        word[start : start + MAX_WORD_LENGTH]
        for start in range(0, len(word), MAX_WORD_LENGTH)
    )
    return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))


def _count_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    words, indices = _dictionary_encode_words(texts)
    counts = np.array([len(_encode_word(word, encoding)) for word in words], np.int64)
    return np.diff(
        np.cumulative_sum(counts[indices.values], include_initial=True)[indices.offsets]
    )


def _encode_texts(texts: pa.Array, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    words, indices = _dictionary_encode_words(texts)
    encoded = [_encode_word(word, encoding) for word in words]
    counts = np.fromiter(map(len, encoded), np.int64)
    token_ids = Ragged.of(np.fromiter(chain.from_iterable(encoded), np.int32), counts)
    return (token_ids.take(indices.row(row)).values for row in range(len(texts)))


@dataclass(frozen=True)
class Tokenizer:
    """A serializable BPE tokenizer. Appends `end_of_text` to every text, including nulls."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, one greater than the highest id in the vocabulary."""
        return 1 + max(map(int, self.ranks.split()[1::2]))

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoder. This is expensive, so it is done once per task."""
        lines = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens that `encode` would return, without materializing the array."""

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                counts = [
                    _count_tokens(part, encoding)
                    for part in iter_slices(texts, _SLICE_BYTES)
                ]
                yield pa.array(np.concatenate(counts) + 1)

        return count_tokens(text)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as token ids, treating special-token literals as ordinary text."""

        @F.arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            eot_id = np.int32(self.end_of_text)
            for texts in batches:
                parts = (
                    _encode_texts(part, encoding)
                    for part in iter_slices(texts, _SLICE_BYTES)
                )
                token_ids = [
                    np.append(tokens, eot_id) for tokens in chain.from_iterable(parts)
                ]
                yield pa.array(token_ids, pa.list_(pa.int32()))

        return encode_tokens(text)
