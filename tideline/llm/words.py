"""Splitting many texts into words at once, on their UTF-8 bytes.

Only ASCII bytes separate words, so a text is split without decoding it. Work on a
batch of texts is a handful of array operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text split at a time; the arrays of a slice take about twenty times as much memory.
SLICE_BYTES = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_kinds(gaps: bytes, borders: bytes = b"") -> np.ndarray:
    """What each byte is: 0 in a word, 1 between words, 2 between stretches of words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = 1
    kinds[list(borders)] = 2
    return kinds


@dataclass
class Words:
    """All words of some texts in order, with A-Z lower-cased.

    ``ids`` are places in ``vocabulary``; ``text`` says which text a word is in, and
    words in the same ``stretch`` have no border between them."""

    vocabulary: list[bytes]
    ids: np.ndarray
    text: np.ndarray
    stretch: np.ndarray


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts`` (strings; null: empty)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = kinds[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text's end also ends its last word.
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = inside[1:-1][first]
    stops[first[1:] - 1] = inside[1:-1][first[1:] - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    offsets = np.zeros(len(begins) + 1, np.int32)
    np.cumsum(stops - begins, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(begins), [
        None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside[1:-1]]])]).dictionary_encode()
    text = np.searchsorted(ends, begins, "right") - 1
    return Words(words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64), text,
                 text + np.searchsorted(np.flatnonzero(kind == 2), begins))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of ``column``; at least one row each."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for at, end in zip(starts, starts[1:]):
        if end > at:
            yield batch.slice(at, end - at)
