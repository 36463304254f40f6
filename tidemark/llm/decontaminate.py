"""Benchmark passages in documents, found by a multi-pattern search that skips.

The patterns are windows of consecutive benchmark words; the symbols are words. As in the
Wu-Manber method, a shift table over blocks of words tells how far a search position may jump,
positions with shift 0 look up the patterns that end in their block, and these are compared
with the text itself. The cursors of many text stretches move together, so each step of the
search is a few array operations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tidemark.llm.texts import LOWER, Texts, Words, byte_set, find_words, rows_with_text, run_hashes, slices, text_of
from tidemark.sources.raw import read_source

WINDOW_WORDS = 10
#: Benchmark words that one search table covers; a larger benchmark is searched in several passes over a text.
TABLE_WORDS = 1_000_000
#: Words of a text that one cursor walks through.
STRETCH = 512
#: Bytes of text that a task searches at a time.
SEARCH_BYTES = 1 << 19
_SLOTS = 1 << 20

#: Digits, letters and every character beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x61, 0x7A), (0x41, 0x5A), (0x80, 0xFF))


class Patterns:
    """Search tables for patterns of one length, in words."""

    def __init__(self, length: int, found: dict[bytes, set]):
        self.length, self.block = length, min(3, length)
        self.texts = sorted(found)
        self.items = [list(found[t]) for t in self.texts]
        packed = [t.split(b" ") for t in self.texts]
        joined = b" ".join(self.texts)
        words = find_words(Texts(np.frombuffer(joined, np.uint8), np.array([0, len(joined)])), WORD_BYTES).hashes.reshape(len(packed), length)
        self.shift = np.full(_SLOTS, length - self.block + 1, np.uint8 if length < 250 else np.int32)
        for end in range(self.block, length + 1):
            slot = self._slot(np.concatenate([run_hashes(w[end - self.block : end], self.block) for w in words]))
            np.minimum.at(self.shift, slot, length - end)
        suffix = np.concatenate([run_hashes(w[-self.block :], self.block) for w in words])
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks & np.uint64(_SLOTS - 1)).astype(np.int64)

    def search(self, data: bytes, words: Words) -> Iterator[tuple[int, int]]:
        """Every occurrence as (its first word, pattern number)."""
        blocks = run_hashes(words.hashes, self.block)
        first, end = words.bounds[:-1], words.bounds[1:]
        stretches = np.maximum(0, -(-(end - first - self.length + 1) // STRETCH))
        owner = np.repeat(np.arange(len(first)), stretches)
        at = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH + self.length - 1
        stop = np.minimum(at + STRETCH, end[owner])
        hits = []
        while len(at):
            jump = self.shift[self._slot(blocks[at - self.block + 1])].astype(np.int64)
            hits.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        key = blocks[last - self.block + 1]
        low, high = np.searchsorted(self.suffix, key, "left"), np.searchsorted(self.suffix, key, "right")
        for w, a, b in zip(last[high > low], low[high > low], high[high > low], strict=True):
            start = w - self.length + 1
            text = b" ".join([data[s:e] for s, e in zip(words.starts[start : w + 1].tolist(), words.ends[start : w + 1].tolist(), strict=True)])
            for k in self.order[a:b]:
                if self.texts[k] == text:
                    yield int(start), int(k)


def tables(items: Iterable[tuple[object, str | None]], length: int = WINDOW_WORDS, table_words: int = TABLE_WORDS) -> Iterator[list[Patterns]]:
    """Search tables for (item, text) pairs, each over at most about ``table_words`` words of the items.

    An item shorter than ``length`` words is one pattern; one without words has none.
    """
    found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    size = 0
    for item, text in items:
        raw = (text or "").encode("utf-8").lower()
        words = find_words(Texts(np.frombuffer(raw, np.uint8), np.array([0, len(raw)])), WORD_BYTES)
        parts = [raw[s:e] for s, e in zip(words.starts, words.ends, strict=True)]
        n = min(length, len(parts))
        for k in range(len(parts) - n + 1 if n else 0):
            found[n][b" ".join(parts[k : k + n])].add(item)
        size += len(parts)
        if size >= table_words:
            yield [Patterns(n, f) for n, f in found.items()]
            found.clear()
            size = 0
    if found:
        yield [Patterns(n, f) for n, f in found.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], length: int = WINDOW_WORDS) -> DataFrame:
    """For every row of ``docs``: its columns ``keep`` as the struct ``row``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window of ``length`` consecutive words of a
    benchmark text, ``items`` lists the ids of the texts with occurring windows, sorted as strings.
    A NULL text has no words. Passages of a text without an id count as hit, but add nothing to ``items``. The benchmark reaches the tasks in tables of bounded size.
    """
    named = benchmark.select(F.col("item_id").cast("string"), "text")
    shared = [docs.sparkSession.sparkContext.broadcast(t) for t in tables(((r[0], r[1]) for r in named.toLocalIterator()), length)]
    rows = rows_with_text(docs, keep)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(text_of(batch), SEARCH_BYTES):
                words = find_words(texts, WORD_BYTES)
                data = LOWER[texts.data].tobytes()
                cover = np.zeros(len(words.starts) + 1, np.int64)
                seen: dict[int, set] = defaultdict(set)
                for table in shared:
                    for patterns in table.value:
                        for start, k in patterns.search(data, words):
                            cover[start] += 1
                            cover[start + patterns.length] -= 1
                            seen[start].update(patterns.items[k])
                hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
                found: list[set] = [set() for _ in range(len(texts))]
                for start, ids in seen.items():
                    found[np.searchsorted(words.bounds, start, "right") - 1] |= ids - {None}
                counts = [pa.array(np.diff(n), pa.int64()) for n in (words.bounds, hit[words.bounds])]
                items = pa.array([sorted(f) for f in found], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(row, len(texts)), *counts, items], ["row", "n_words", "n_hit", "items"])

    return rows.mapInArrow(search, rows.select("row").schema.add("n_words", "long").add("n_hit", "long").add("items", ArrayType(StringType())))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat benchmark passages, and a digest of the passages' items."""
    found = find_passages(read_source(spark, folder, "documents"), read_source(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their columns as they are."""
    return find_passages(docs, benchmark, docs.columns).where("n_hit = 0").select("row.*")
