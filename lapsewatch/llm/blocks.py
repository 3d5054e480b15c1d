"""Utilities for splitting and coalescing a task's Arrow batches for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 * 1024


@dataclass(frozen=True)
class Block:
    """A batch of rows whose ``text`` values are exposed as one contiguous byte array, ``data``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Block:
        """Create a zero-copy view of the batch's ``text`` column, which must not contain nulls."""
        texts = batch["text"].cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(batch, data, offsets - offsets[0])

    def __len__(self) -> int:
        return self.rows.num_rows

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Split batches into blocks of about ``block_bytes`` bytes, without splitting any row."""
    for batch in filter(len, batches):
        for start, end in pairwise(
            find_run_bounds(Block.of(batch).offsets[:-1] // block_bytes)
        ):
            yield Block.of(batch.slice(start, end - start))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first new key after ``min_rows`` rows."""
    buffer, row_count, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts = find_run_bounds(keys)[int(keys[0] == last_key) : -1]
        offset = 0
        while (
            split_idx := np.searchsorted(starts, offset + min_rows - row_count)
        ) < len(starts):
            yield pa.concat_batches(
                [*buffer, batch.slice(offset, starts[split_idx] - offset)]
            )
            buffer = []
            row_count = 0
            offset = starts[split_idx]
        buffer.append(batch.slice(offset))
        row_count += len(batch) - offset
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS, as the allocators would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
