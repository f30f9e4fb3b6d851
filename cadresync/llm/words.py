"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from cadresync.llm.tasks import lengths_to_bounds, pack

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_WORD_BYTES = 32


def build_byte_lookup(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte matching the single-character `pattern` and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_lookup(rb"[^\x20\x09-\x0D]")
_WHITESPACE_TO_SPACE = bytes(
    value if NOT_SPACE[value] else ord(" ") for value in range(256)
)


class TokenizedTexts:
    """UTF-8 texts split into words (maximal runs of `word_bytes`), ASCII-lowercased unless `keep_case` is set.

    `data` holds all texts, each followed by a newline; text i begins at `text_starts[i]`. Word j is
    `data[starts[j]:ends[j]]`, and text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, *, keep_case: bool = False
    ) -> None:
        encoded = texts.cast(pa.binary()).to_pylist()
        data = b"\n".join([*encoded, b""])
        self.data = data if keep_case else data.lower()
        self.text_starts = lengths_to_bounds([len(text) + 1 for text in encoded])
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorized across words, eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = splitmix64_mix(
            first_block + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
            block = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = splitmix64_mix(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        spans = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return hashes


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize each text to the UTF-8 bytes of its ASCII-lowercased words, each preceded by a single space."""
    words = TokenizedTexts(texts)
    data = np.frombuffer(b" " + words.data.translate(_WHITESPACE_TO_SPACE), np.uint8)
    in_word = data != ord(" ")
    return pack(
        data[:-1][in_word[:-1] | in_word[1:]],
        lengths_to_bounds(words.ends - words.starts + 1)[words.bounds],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` word hashes, indexed by its first word. Windows may span texts."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return windows


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment `values[bounds[i]:bounds[i + 1]]` in double precision. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def code_point_offsets(text: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map byte offsets in UTF-8 `text` to code point offsets."""
    offsets = sorted({0, *byte_offsets})
    return dict(
        zip(
            offsets,
            accumulate(
                (len(text[a:b].decode()) for a, b in pairwise(offsets)), initial=0
            ),
        )
    )
