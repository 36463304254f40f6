"""Language identification by a small convolutional network over bytes.

The network looks at windows of fixed length. Filters of several widths slide over the bytes,
each filter keeps its strongest response in the window, and a softmax over these gives the
language. Every window of a text counts, weighted by its letters, so long texts are judged whole.
It is trained in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import sample_of
from tidemark.llm.texts import LOWER, byte_set, rows_with_text, slices, text_of
from tidemark.sources.raw import read_source

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
#: Labelled rows to learn from at most, and windows taken from each.
TRAINING_ROWS, WINDOWS_A_ROW = 4000, 2

#: A text goes if the network gives noise at least this probability.
NOISE = 0.9
#: First and last letters of the alphabets that made-up noise is drawn from.
_ALPHABETS = ("az", "AZ", "09", "\u00e0\u00ff", "\u03b1\u03c9", "\u0430\u044f", "\u05d0\u05ea", "\u0627\u064a", "\u0905\u0939", "\u3042\u3093", "\u4e00\u9fa5", "\uac00\ud7a3")

#: ASCII letters, and the bytes of characters beyond ASCII.
_LETTERS = byte_set((65, 90), (97, 122), (128, 255))


@dataclass
class ByteNetwork:
    """Filters as tables: ``filters[w][k, b]`` is what byte ``b`` at offset ``k`` adds to each filter of width ``w``."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, at least 0, and where it was."""
        best, where = [], []
        for width, table in self.filters.items():
            n = windows.shape[1] - width + 1
            sums = table[0][windows[:, :n]]
            for k in range(1, width):
                sums += table[k][windows[:, k : k + n]]
            at = sums.argmax(1)
            where.append(at)
            best.append(np.take_along_axis(sums, at[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), np.concatenate(where, 1)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """As ``pooled``, without the places: adds up pairs of bytes from ready-made tables."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        best = []
        for width, table in self.filters.items():
            n = windows.shape[1] - width + 1
            sums = None
            for k in range(0, width - 1, 2):
                part = self._pair_table(width, k)[pairs[:, k : k + n]]
                sums = part if sums is None else np.add(sums, part, out=sums)
            if width % 2:
                sums += table[width - 1][windows[:, width - 1 : width - 1 + n]]
            best.append(sums.max(1))
        return np.maximum(np.concatenate(best, 1), 0)

    def _pair_table(self, width: int, k: int) -> np.ndarray:
        made = self.__dict__.setdefault("_pairs", {})
        if (width, k) not in made:
            table = self.filters[width]
            made[width, k] = (table[k][:, None, :] + table[k + 1][None, :, :]).reshape(65536, -1)
        return made[width, k]

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        score = pooled @ self.weights + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of ``size`` lower-case bytes, the last one padded with zeros, and each window's text."""
    counts = -(-np.diff(offsets) // size)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
    at = starts[:, None] + np.arange(size)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, LOWER[data[np.minimum(at, max(len(data) - 1, 0))]], 0).astype(np.uint8), owner


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled windows by Adam on the cross-entropy. Languages weigh the same, however rare."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    filters = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = ByteNetwork(names, filters, random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    raw = [t.encode("utf-8") for t in texts]
    x, owner = cut_windows(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    y = np.searchsorted(names, languages)[owner]
    share = (len(y) / len(names) / np.maximum(np.bincount(y, minlength=len(names)), 1)).astype(np.float32)
    params = [*filters.values(), net.weights, net.bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            pooled, where = net.pooled(x[batch])
            error = net.probabilities(pooled)
            error[np.arange(len(batch)), y[batch]] -= 1
            error *= share[y[batch]][:, None] / len(batch)
            back = (error @ net.weights.T) * (pooled > 0)
            grads = []
            for i, width in enumerate(WIDTHS):
                grad = np.zeros_like(filters[width])
                part = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    seen = np.take_along_axis(x[batch], where[:, part] + k, 1)
                    np.add.at(grad[k], (seen, np.arange(FILTERS)[None, :]), back[:, part])
                grads.append(grad)
            grads += [pooled.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def noise_like(texts: list[str], seed: int = 7) -> list[str]:
    """As many windows of noise as ``texts``: their letters shuffled, random letters of one alphabet in words, or an encoded blob."""
    random = np.random.default_rng(seed)
    blob = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    out = []
    for k, text in enumerate(texts):
        if k % 3 == 0:
            out.append("".join(random.permutation(list(text))))
        elif k % 3 == 1:
            first, last = map(ord, _ALPHABETS[random.choice([0, random.integers(len(_ALPHABETS))])])
            letters = random.choice(random.integers(first, last + 1, random.integers(5, 40)), WINDOW)
            letters[random.random(WINDOW) < random.choice([0, 0.15])] = ord(" ")
            out.append("".join(map(chr, letters)))
        else:
            out.append("".join(random.choice(blob[: random.choice([26, 52, 64])], WINDOW)))
    return out


def training_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled texts, each as windows spread over it."""
    spread = [F.substring("text", F.lit(1) + (F.length("text") * k / WINDOWS_A_ROW).cast("int"), F.lit(WINDOW)) for k in range(WINDOWS_A_ROW)]
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    return sample_of(labelled, rows, "doc_id").select("lang", *(c.alias(f"w{k}") for k, c in enumerate(spread)))


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, noise: bool = False) -> ByteNetwork:
    """Train on a sample of at most ``rows`` rows of (doc_id, text, lang); without any, every text is ``und``.

    With ``noise`` the network also learns to tell made-up noise, as one more language ``und``.
    """
    sample = training_sample(labelled, rows).collect()
    pairs = [(w, r["lang"]) for r in sample for w in r[1:] if w.strip()]
    if noise:
        pairs += [(w, UNKNOWN) for w in noise_like([w for w, _ in pairs[::2]])]
    return train([w for w, _ in pairs], [lang for _, lang in pairs])


def predict(docs: DataFrame, net: ByteNetwork, keep: list[str]) -> DataFrame:
    """For every row, its columns ``keep`` as the struct ``row``, ``lang_pred`` and ``score``.

    The score is the mean probability over the text's windows. Text that is NULL, empty or
    without a letter is ``und`` with score 0.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = rows_with_text(docs, keep, has_letter.alias("has_letter"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(text_of(batch), 1 << 18):
                total = np.zeros((len(texts), max(1, len(net.languages))))
                if net.languages and len(texts.data):
                    windows, owner = cut_windows(texts.data, texts.offsets)
                    likely = np.concatenate([net.probabilities(net.strongest(w)) for w in np.array_split(windows, -(-len(windows) // 64))])
                    likely = likely * _LETTERS[windows].sum(1, keepdims=True)
                    for k in range(total.shape[1]):
                        total[:, k] = np.bincount(owner, likely[:, k], len(texts))
                weight = total.sum(1)
                known = (weight > 0) & batch["has_letter"].slice(row, len(texts)).to_numpy(zero_copy_only=False)
                names = [net.languages[b] if k else UNKNOWN for b, k in zip(total.argmax(1), known, strict=True)]
                scores = np.where(known, np.minimum(total.max(1) / np.maximum(weight, 1e-9), 1), 0)
                kept = batch["row"].slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    return rows.mapInArrow(label, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees, by the CRC of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out.

    Rows that repeat get equal results; a NULL ``doc_id`` is kept and counts as held out.
    """
    docs = read_source(spark, folder, "documents").withColumn("held_out", F.coalesce(held_out(), F.lit(True)))
    net = fit(docs.where("not held_out"))
    return predict(docs, net, ["doc_id", "held_out"]).select("row.*", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows whose text is in some language, with their columns as they are.

    Rows without text or without a letter go, and so do texts that the network takes for noise: random letters,
    encoded data. The network learns from the ``lang`` column; if that names no language, all texts with a letter stay.
    """
    net = fit(docs, noise=True)
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lost = (F.col("lang_pred") == UNKNOWN) & ((F.col("score") == 0) | (F.col("score") >= NOISE))
    return predict(docs, net, docs.columns).where(~lost).select("row.*")
