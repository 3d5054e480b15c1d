"""Tokenize a block of texts and compute hashed term frequencies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapsewatch.llm.blocks import Block, lengths_to_offsets, find_run_bounds
from lapsewatch.llm.hashing import sliding_uint64, hash_tuples

TERM_BITS = 20
TERM_COUNT = 1 << TERM_BITS

# Translation tables that map each byte to 1 if it is in the character class, otherwise 0.
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_PUNCTUATION = bytes(byte in b"!\"#$%&'()*+,-./:;?@" for byte in range(256))
_IS_LETTER = np.array(
    [chr(code_point).lower().isalpha() for code_point in range(0x800)]
)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Row ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def folded(cls, block: Block) -> Words:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
        return cls._find(block, block.data.tobytes().lower(), _ALPHANUMERIC)

    @classmethod
    def verbatim(cls, block: Block) -> Words:
        """Split on ASCII whitespace and before punctuation that follows a letter, keeping case."""
        data = block.data.tobytes()
        punct_indices = np.flatnonzero(
            np.frombuffer(data.translate(_PUNCTUATION), bool)
        )
        lead_byte, last_byte = (
            block.data.take(punct_indices - lag, mode="clip").astype(int)
            for lag in (2, 1)
        )
        code_points = np.where(
            lead_byte >> 5 == 0b110, (lead_byte & 31) << 6 | last_byte & 63, 0
        )
        split_points = punct_indices[
            _IS_LETTER[np.where(last_byte < 0x80, last_byte, code_points)]
        ]
        return cls._find(block, data, _NOT_SPACE, split_points)

    @classmethod
    def _find(
        cls,
        block: Block,
        data: bytes,
        word_byte_table: bytes,
        *split_points: np.ndarray,
    ) -> Words:
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[np.concatenate([block.offsets, *split_points])] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        offsets = np.searchsorted(starts, block.offsets)
        return cls(
            np.frombuffer(data, np.uint8), in_word, starts, ends - starts, offsets
        )

    def per_row(self) -> np.ndarray:
        """Return the number of words in each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_row())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        arrays = [lengths_to_offsets(self.lengths), self.data[self.inside]]
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def terms(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``prefix_length`` bytes, to a term ID below ``TERM_COUNT``.

        The hash covers only the length and the first and last eight bytes.
        """
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        chunks = sliding_uint64(self.data)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = chunks[self.starts] << excess_bits
        tail = chunks[self.starts + np.maximum(lengths - 8, 0)] << excess_bits
        hashes = hash_tuples(head, tail, lengths + ((prefix_length or 0) << 32))
        return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)

    def term_counts(
        self, prefix_lengths: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row, term and count arrays for words and prefixes, sorted by row and term."""
        row_bits = self.rows() << TERM_BITS
        keys = np.sort(
            np.concatenate(
                [row_bits | self.terms(length) for length in (None, *prefix_lengths)]
            )
        )
        bounds = find_run_bounds(keys)
        keys = keys[bounds[:-1]]
        return keys >> TERM_BITS, keys & (TERM_COUNT - 1), np.diff(bounds)
