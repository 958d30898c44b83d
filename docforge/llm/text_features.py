"""Document-level text features that need no vocabulary, computed on Arrow batches on executors."""

import string

import numpy as np
import pyarrow as pa

from docforge.llm.shingles import (
    Ragged,
    shingle_hashes,
    iter_slices,
    text_bytes,
    word_hashes,
)

# Character classes for the ratio features. Non-ASCII characters count as lowercase letters.
CHARACTER_KINDS = {
    "small_letters": string.ascii_lowercase,
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "full_stops": ".",
    "pauses": ",;:",
    "outcries": "!?",
    "quotes_and_brackets": "\"'`()[]",
    "joiners": "-+/@_=",
    "separators": "|\\~^",
    "markup": "<>{}",
    "symbols": "#$%&*",
}
_CONTROL = len(CHARACTER_KINDS)
_CONTINUATION = len(CHARACTER_KINDS) + 1
N_FEATURES = len(CHARACTER_KINDS) + 6

# Smoothing terms added to the denominators, since ratios from short texts are unreliable.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 100, 20


def _build_byte_kind_lookup() -> np.ndarray:
    lookup = np.full(256, _CONTROL, np.uint8)
    for kind, characters in enumerate(CHARACTER_KINDS.values()):
        lookup[list(characters.encode())] = kind
    lookup[0x80:0xC0], lookup[0xC0:] = _CONTINUATION, lookup[ord("a")]
    return lookup


_BYTE_KINDS = _build_byte_kind_lookup()


def _count_characters(texts: pa.Array) -> np.ndarray:
    data = text_bytes(texts)
    n_kinds = _CONTINUATION + 1
    bins = np.repeat(np.arange(len(texts)) * n_kinds, data.sizes) + _BYTE_KINDS.take(
        data.values
    )
    return np.bincount(bins, minlength=len(texts) * n_kinds).reshape(-1, n_kinds)[
        :, :-1
    ]


def _count_repeated_shingles(words: Ragged, width: int) -> np.ndarray:
    shingles = shingle_hashes(words, width)
    return shingles.sizes - shingles.distinct().sizes


def _compute_slice_features(texts: pa.Array) -> np.ndarray:
    character_counts = _count_characters(texts)
    words = word_hashes(texts)
    n_characters = character_counts.sum(axis=1) + _EXTRA_CHARACTERS
    n_words = words.sizes + _EXTRA_WORDS
    consecutive_repeats = words.sizes - words.where(words.changes()).sizes
    repeat_counts = np.column_stack(
        [consecutive_repeats, _count_repeated_shingles(words, 4)]
    )
    return np.column_stack(
        [
            words.sizes > 0,
            np.log(n_words),
            np.log(n_characters / n_words),
            repeat_counts / n_words[:, None],
            character_counts / n_characters[:, None],
        ]
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute `N_FEATURES` features per text, treating null as empty.

    The features are, in order: whether the text has any words; log word count and log mean word
    length; the ratios of consecutive duplicate words and of duplicate word 4-grams; and the ratio
    of each character class and of control characters.
    """
    return np.concatenate(
        [_compute_slice_features(part) for part in iter_slices(texts)]
    )
