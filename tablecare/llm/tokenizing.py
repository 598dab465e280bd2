"""Batch text encoding using a tokenizer from the ``tokenizers`` library.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across their boundaries. Texts are
therefore split into *pieces* at guaranteed pre-token boundaries, and each distinct piece is encoded only once.
The ids are identical to those from encoding the whole text. For other tokenizers, each text is a single piece.
"""

from __future__ import annotations

import codecs
import os
import re
import string
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablecare.errors import ConfigurationError
from tablecare.llm.arrays import lengths_to_offsets, concat_ranges, sums
from tablecare.llm.texts import map_texts, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

ID_TYPE = np.dtype("<u4")

# Longer pieces rarely repeat, so they are not worth caching.
_MAX_CACHED_PIECE_CHARS = 32


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer's JSON file, serialized with the job so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Read the tokenizer file at ``path``, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
            )
        return cls(
            Path(
                path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
            ).read_text(encoding="utf-8")
        )

    def encoder(self) -> Encoder:
        """Return the encoder for this tokenizer, cached per process."""
        return _get_encoder(self.definition)

    def token_count(self, text: Column | str) -> Column:
        """Return the number of tokens in ``text``, or 0 for null."""

        def count_batch_tokens(texts: pa.Array) -> pa.Array:
            encoder = self.encoder()
            pieces, offsets = encoder.cut(texts)
            return pa.array(sums(encoder.count_pieces(pieces), offsets))

        return map_texts(count_batch_tokens, text, "bigint")


class Encoder:
    """Encodes texts without adding special tokens, padding or truncating. Each cached piece uses about 150 bytes."""

    def __init__(self, definition: str, remembered_pieces: int = 450_000):
        self._capacity = remembered_pieces
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._may_cut = _supports_safe_splits(self._tokenizer)
        self._known: dict[str, bytes] = {}
        self._line_feed = self._encode_piece("\n")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pieces, offsets = self.cut(texts)
        ids, starts, lengths = self._look_up(pieces)
        return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]

    def count(self, text: str) -> int:
        """Return the number of tokens in a single text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, returning a flat array of pieces and each text's offset into it.

        Whether a position is a split point depends only on the characters immediately before and after it.
        """
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            is_boundary[_find_safe_split_points(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(boundaries, offsets)

    def count_pieces(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return self._look_up(pieces)[2]

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the distinct pieces, and each input piece's start and length in them."""
        dict_array = pieces.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, distinct_pieces))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._learn(distinct_pieces[cache_misses].tolist())
        ):
            encoded[index] = ids
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        codes = dict_array.indices.to_numpy()
        return (
            np.frombuffer(b"".join(encoded), ID_TYPE),
            lengths_to_offsets(lengths)[codes],
            lengths[codes],
        )

    def _learn(self, pieces: list[str]) -> list[bytes]:
        encoded = list(map(self._encode_piece, pieces))
        self._known.update(
            pair
            for pair in zip(pieces, encoded)
            if len(pair[0]) <= _MAX_CACHED_PIECE_CHARS
        )
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached first, so evict the newest entries.
            for _ in range(len(self._known) - self._capacity * 7 // 8):
                self._known.popitem()
        return encoded

    def _encode_piece(self, piece: str) -> bytes:
        if self._may_cut and _SINGLE_PRE_TOKEN_PATTERN.fullmatch(piece):
            # Fast path: pass a single pre-token directly to the BPE model, at less than half the cost.
            byte_level_text, _ = codecs.charmap_decode(
                piece.encode(), "strict", _BYTE_ALPHABET
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        elif (
            self._may_cut
            and piece.startswith("\n")
            and _SINGLE_PRE_TOKEN_PATTERN.fullmatch(piece, 1)
        ):
            return self._line_feed + self._encode_piece(piece[1:])
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to characters from U+0100 up."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = map(chr, count(0x100))
    return "".join(
        char if char in alphabet else next(substitutes) for char in map(chr, range(256))
    )


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BYTE_ALPHABET = _build_byte_alphabet()

# A run of Latin or Cyrillic letters, or of digits, with an optional leading space.
_SINGLE_PRE_TOKEN_PATTERN = re.compile(
    r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u0481]+|[0-9]+)"
)

_WHITESPACE_MASK = _build_byte_mask(string.whitespace)
_DELIMITER_MASK = _build_byte_mask(string.whitespace + ",.")
_ALPHANUMERIC_MASK = _build_byte_mask(string.ascii_letters + string.digits)
_VISIBLE_ASCII_MASK = _build_byte_mask(
    string.ascii_letters + string.digits + string.punctuation
)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find offsets where whitespace follows a visible character, or a comma or period follows a letter or digit."""
    positions = np.flatnonzero(_DELIMITER_MASK.take(data[1:])) + 1
    prev_byte = data[positions - 1]
    lead_byte = data[np.maximum(positions - 2, 0)]
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    after_visible = _VISIBLE_ASCII_MASK[prev_byte] | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    after_alphanumeric = _ALPHANUMERIC_MASK[prev_byte] | (
        (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    return positions[
        np.where(_WHITESPACE_MASK[data[positions]], after_visible, after_alphanumeric)
    ]


def _supports_safe_splits(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return pre_tokenizer.use_regex and all(
        map(_is_split_safe_token, tokenizer.get_added_tokens_decoder().values())
    )


def _is_split_safe_token(added: AddedToken) -> bool:
    """Return whether an added token can neither span a split point nor occur inside a plain word."""
    may_span_split = (
        added.lstrip
        or added.rstrip
        or added.single_word
        or _DELIMITER_MASK[list(added.content.encode())].any()
    )
    return not may_span_split and not _SINGLE_PRE_TOKEN_PATTERN.fullmatch(added.content)
