"""Words of many texts at once, as integer codes over Arrow buffers.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Working on the UTF-8 bytes of a whole batch keeps the cost per word at a few
nanoseconds and the memory at a few times the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a batch: one code per word, and where each text's words begin."""

    codes: np.ndarray
    bounds: np.ndarray  # texts + 1 positions in codes
    distinct: pa.Array  # binary; codes point into it


def slices(rows: pa.RecordBatch | pa.Array, column: str | None = None,
           limit: int = 8 << 20, per_text: int = 0) -> Iterator[pa.RecordBatch | pa.Array]:
    """Runs of rows with about limit bytes of text each, so that memory follows the limit.

    A single text is never cut; one above the limit ends its run. Each text counts
    per_text bytes more than it has, for work that needs memory even for an empty one.
    """
    texts = rows[column] if column else rows
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    size = np.cumsum(lengths.astype(np.int64) + per_text)
    edges = np.unique([0, *np.flatnonzero(np.diff(size // limit)) + 1, len(size)])
    for start, end in zip(edges[:-1], edges[1:]):
        yield rows.slice(start, end - start)


def in_slices(work: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = 8 << 20,
              per_text: int = 0) -> pa.Array:
    """Apply work to one run of texts after another."""
    done = [work(run) for run in slices(texts, limit=limit, per_text=per_text)]
    return pa.concat_arrays(done) if done else work(texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and texts + 1 offsets; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values between consecutive bounds; an empty stretch sums to 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def words_in(raw: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words of texts given as bytes end to end, and the byte at which each word starts.

    between marks the byte values that separate words.
    """
    inside = ~between[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    kept = np.concatenate(([0], np.cumsum(inside)))
    at = np.flatnonzero(starts)
    offsets = np.append(kept[at], kept[-1]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    encoded = words.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False),
                 np.searchsorted(at, bounds), encoded.dictionary), at


def split_words(texts: pa.Array, lower: bool) -> Words:
    """Words of each text, with A-Z lower-cased on request."""
    raw, bounds = text_bytes(texts)
    return words_in(LOWER[raw] if lower else raw, bounds, IS_SPACE)[0]
