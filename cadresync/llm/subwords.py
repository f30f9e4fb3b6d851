"""Tokenize text with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from cadresync.errors import CadresyncError
from cadresync.files import Location
from cadresync.llm.tasks import (
    lengths_to_bounds,
    make_chunked_udf,
    pack,
    unpack,
    sanitized_text,
)
from cadresync.llm.words import build_byte_lookup, normalize_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that the published byte-level vocabularies apply before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 leading bytes that cannot start whitespace. The pattern always splits before a space followed by one of them.
_IS_WORD_START = np.frombuffer(
    build_byte_lookup(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"), bool
)
_MAX_PIECE_BYTES = 1 << 14
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary from a rank file, with an end-of-text token ID appended after the last rank.

    Token IDs match the published tokenizer, except that sequences of over 16 KB without a space are
    encoded in chunks, because BPE merging takes quadratic time. Encoding is always lossless.
    """

    ranks: str

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a rank file from a local path or URI. Defaults to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise CadresyncError(
                    "give the path of a rank file, or set TOKENIZER_DIR"
                )
            path = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
        return cls(
            Location(
                spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
            ).read_text()
        )

    @property
    def end_id(self) -> int:
        return self.ranks.strip().count("\n") + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token ID."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def token_ids(self, spark: SparkSession, *, words_only: bool = False) -> Column:
        """Tokenize the `text` column into a binary column of packed `dtype` token IDs, ending with `end_id`.

        With `words_only`, whitespace and ASCII case are normalized first, so they do not affect the IDs.
        """
        broadcast_vocab = spark.sparkContext.broadcast(self)

        def encode(texts: pa.Array) -> pa.Array:
            return pack(
                *broadcast_vocab.value.encode(
                    normalize_texts(texts) if words_only else texts
                )
            )

        return make_chunked_udf(spark, encode, "binary", _CHUNK_BYTES)(sanitized_text())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the text boundary offsets."""
        ids, bounds = _get_encoder(self.ranks).encode(texts)
        return ids.astype(self.dtype), bounds

    def decode(self, ids: np.ndarray) -> list[str]:
        """Decode each sequence terminated by `end_id` into a string."""
        sequences = np.split(ids, np.flatnonzero(ids == self.end_id) + 1)[:-1]
        return [
            _get_encoder(self.ranks).merges.decode(sequence[:-1].tolist())
            for sequence in sequences
        ]


class _Encoder:
    """Batch encoder that runs BPE merging only once per distinct word."""

    def __init__(self, ranks: str) -> None:
        token_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.strip().splitlines())
        }
        self.merges = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=token_ranks,
            special_tokens={},
        )
        self._token_bytes = np.array(
            [len(token) for token in sorted(token_ranks, key=token_ranks.get)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = unpack(texts.cast(pa.binary()), np.uint8)
        split_offsets = _piece_bounds(data, text_bounds)
        pieces = pack(data, split_offsets).dictionary_encode()
        dict_ids, dict_bounds = self._encode_each(pieces.dictionary)
        dict_indices = pieces.indices.to_numpy()
        lengths = np.diff(dict_bounds)[dict_indices]
        id_bounds = lengths_to_bounds(lengths)
        gather_indices = np.repeat(dict_bounds[dict_indices] - id_bounds[:-1], lengths)
        gather_indices += np.arange(len(gather_indices))
        bounds = id_bounds[np.searchsorted(split_offsets, text_bounds)]
        return np.insert(
            dict_ids[gather_indices], bounds[1:], len(self._token_bytes)
        ), bounds + np.arange(len(bounds))

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece. Pieces that start a word cannot merge with the previous one, so are batched with it."""
        data, bounds = unpack(pieces, np.uint8)
        spans = pairwise(np.union1d(bounds[~_word_start_mask(data)[bounds]], [0]))
        encoded = (
            self.merges.encode_to_numpy(
                data[a:b].tobytes().decode(), disallowed_special=()
            )
            for a, b in spans
        )
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)


@lru_cache(maxsize=1)
def _get_encoder(ranks: str) -> _Encoder:
    return _Encoder(ranks)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all offsets, including the end offset, that is true at each space preceding a word."""
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    mask = np.zeros(len(data) + 1, bool)
    mask[space_offsets] = _IS_WORD_START[data[space_offsets + 1]]
    return mask


def _piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_boundary = _word_start_mask(data)
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(bounds) > _MAX_PIECE_BYTES):
        char_offsets = bounds[i] + np.flatnonzero(
            data[bounds[i] : bounds[i + 1]] & 0xC0 != 0x80
        )
        is_boundary[char_offsets[:: _MAX_PIECE_BYTES // 4]] = True
    return np.flatnonzero(is_boundary)
