"""Token ids for blocks of texts, from a file of the ``tokenizers`` library."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapsewatch.llm.blocks import Block
from lapsewatch.llm.words import Words

WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 2048

_SEPARATOR = b" \x7f "
_SPACING_PROBE = " It's  a\ttest,\n\n12 3 e ́ Σ ΣΣ\r\n! ? 's\x0b.\x0cend. e.g., 1.5 "


class BlockEncoder:
    """Gives the ids that the tokenizer would give, without special tokens.

    A tokenizer that drops white space encodes a text as it would encode its words one by one. Each
    distinct word is then encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = [_SPACING_PROBE.encode()]
        words = (
            Words.verbatim(Block.of(pa.record_batch({"text": probe})))
            .strings()
            .to_pylist()
        )
        self._by_word = self._encode(probe).flatten() == self._encode(words).flatten()
        self._separator = self._encode([_SEPARATOR]).flatten().to_numpy()
        self._words, self._ids = pa.array([], pa.large_binary()), self._encode([])

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All the block's ids, and the offsets at which each text's start and the last's end."""
        if not self._by_word:
            lists = self._encode(block.rows["text"].to_pylist())
            return lists.flatten().to_numpy(), lists.offsets.to_numpy()

        words = Words.verbatim(block)
        numbered = words.strings().dictionary_encode()
        places = (
            pc.index_in(numbered.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._words) + np.arange(len(unknown))
        new = numbered.dictionary.take(unknown)
        calls = (
            new[at : at + WORDS_PER_CALL] for at in range(0, len(new), WORDS_PER_CALL)
        )
        encoded = (self._encode_words(call.to_pylist()) for call in calls)
        ids = pa.concat_arrays([self._ids, *encoded])
        if len(ids) <= WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, new]), ids
        lists = ids.take(places).take(numbered.indices)
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[words.offsets]

    def _encode_words(self, words: list[bytes]) -> pa.LargeListArray:
        """As ``_encode``, at half the cost: as one text, whose ids are cut at a separating word."""
        ids = self._encode([_SEPARATOR.join([*words, b""])]).flatten().to_numpy()
        separates = np.isin(ids, self._separator)
        if separates.sum() != len(words):
            return self._encode(words)
        ends = np.flatnonzero(separates) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~separates])

    def _encode(self, texts: list[bytes]) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text.decode(errors="replace")])[0].ids for text in texts]
        return pa.array(ids, pa.large_list(pa.uint32()))
