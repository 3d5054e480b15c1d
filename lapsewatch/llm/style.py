"""Document-level style features: uppercase, digits, punctuation, word repetition and brevity.

Each feature is a ratio from 0 to 1. Every threshold that the ratio reaches emits a term, with an id
after those of the word terms, so that a linear model can learn the threshold at which it matters.
"""

from string import ascii_uppercase, digits, punctuation

import numpy as np

from lapsewatch.llm.blocks import Block
from lapsewatch.llm.words import TERM_COUNT, Words

LEVELS = (1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2)
CHARACTER_KINDS = (ascii_uppercase, digits, punctuation)
STYLE_TERM_COUNT = (len(CHARACTER_KINDS) + 2) * len(LEVELS)

# Translation table mapping each byte to its 1-based index in CHARACTER_KINDS, or 0 if it has none.
_BYTE_TO_KIND = bytes(
    sum(
        kind_id
        for kind_id, chars in enumerate(CHARACTER_KINDS, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)


def extract_style_terms(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term id of each threshold reached. Empty texts produce no terms."""
    ratios = np.column_stack([_character_shares(block), *_word_shares(words)])
    rows, term_offsets = np.nonzero(
        (ratios[:, :, None] >= LEVELS).reshape(-1, STYLE_TERM_COUNT)
    )
    return rows, TERM_COUNT + term_offsets


def _character_shares(block: Block) -> np.ndarray:
    """Return the fraction of each text's bytes in each character class."""
    kinds = np.frombuffer(block.data.tobytes().translate(_BYTE_TO_KIND), np.uint8)
    positions = np.flatnonzero(kinds > 0)
    num_kinds = len(CHARACTER_KINDS)
    flat_indices = block.row_at(positions) * num_kinds + kinds[positions] - 1
    counts = np.bincount(flat_indices, minlength=len(block) * num_kinds).reshape(
        -1, num_kinds
    )
    return counts / np.maximum(np.diff(block.offsets), 1)[:, None]


def _word_shares(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of words repeating the previous word, and inverse word count."""
    rows = words.rows()
    terms = words.terms()
    word_counts = words.per_row()
    is_repeat = (terms[1:] == terms[:-1]) & (rows[1:] == rows[:-1])
    inv_counts = (word_counts > 0) / np.maximum(word_counts, 1)
    return (
        np.bincount(rows[1:][is_repeat], minlength=len(word_counts)) * inv_counts,
        inv_counts,
    )
