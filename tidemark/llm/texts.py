"""Texts of an Arrow column as bytes, and their words found many at a time.

Tasks work on slices of about a megabyte of whole texts, so the arrays they build stay
small however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


@dataclass
class Texts:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` is the UTF-8 of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def rows_with_text(docs: DataFrame, keep: list[str], *more: Column) -> DataFrame:
    """The columns ``keep`` as the struct ``row``, ``text`` beside it unless ``row`` holds it, and ``more``.

    So no text goes to a task twice.
    """
    return docs.select(F.struct(*keep).alias("row"), *([] if "text" in keep else ["text"]), *more)


def text_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of :func:`rows_with_text`."""
    return batch["text"] if "text" in batch.schema.names else batch["row"].field("text")


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column's texts in slices of about ``size`` bytes, each with its first row's number.

    A NULL counts as an empty text. A text longer than ``size`` is a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = offsets[row : end + 1]
        yield row, Texts(data[part[0] : part[-1]], part - part[0])
        row = end


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that marks the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Every byte but the space and the controls from tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a slice: byte ranges, a 64-bit hash each, and ``bounds`` of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """The maximal runs of ``word_bytes`` in each text, hashed with A-Z in lower case.

    A word's hash is a polynomial of its bytes, read off running sums over the slice.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[first[first > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER[data]] * _power_table(_ODD, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(pow(_ODD, -1, 1 << 64), len(data))[starts]
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[k : k + n]
    return mix(out)
