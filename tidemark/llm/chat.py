"""Chats as training tokens with a loss mask, and back.

Every turn is ``BEGIN role BODY text END``: the three marks are reserved token ids beyond the
vocabulary, spliced between segments that are encoded on their own, so no text can produce them.
Where tokens are shown as text the marks appear as strings; the same strings inside a text are
escaped with a backslash. Positions in a chat and the mask are prefix sums of segment lengths.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
MARKS = ("### ", ":\n", "\n</turn>\n")
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"\\*(?:### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")


def escape(text: str) -> str:
    """Put a backslash before every control string, and before the backslashes in front of it."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Codec:
    """Encodes turns to token ids and back; the marks take the three ids after the vocabulary."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.begin, self.body, self.end = size, size + 1, size + 2

    def encode(self, roles: list[str], texts: list[str]) -> list[tuple[list[int], int]]:
        """Each turn's ids, and where its text starts in them."""
        parts = self.tokenizer.encode_batch([*roles, *map(escape, texts)], add_special_tokens=False)
        pairs = zip(parts[: len(roles)], parts[len(roles) :], strict=True)
        return [([self.begin, *r.ids, self.body, *t.ids, self.end], len(r) + 2) for r, t in pairs]

    def decode(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text, still escaped, of the one turn that ``ids`` holds."""
        body = int(np.flatnonzero(ids == self.body)[0])
        if ids[0] != self.begin or ids[-1] != self.end:
            raise ValueError("a turn does not start and end with its marks")
        return self.text(ids[1:body]), self.text(ids[body + 1 : -1])

    def text(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level vocabulary in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every turn of (conv_id, turn, role, text), and its place in the chat.

    Returns (conv_id, turn, ids, start, loss_from, loss_to): the turn's first position, and the range
    that counts for the loss, which holds the text of the assistant's turns and is empty for others.
    NULL roles and texts count as empty. Turns are in order of ``turn``, ties by role and text; a chat
    may have any number of turns, for a row never holds more than one.
    """
    shared = conversations.sparkSession.sparkContext.broadcast(vocabulary)
    rows = conversations.select(F.struct("conv_id", "turn").alias("row"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                made = codec.encode(part["role"].to_pylist(), part["text"].to_pylist())
                columns = [pa.array([ids for ids, _ in made], pa.list_(pa.int32())), pa.array([b for _, b in made], pa.int32())]
                yield pa.RecordBatch.from_arrays([part["row"], part["role"], *columns], ["row", "role", "ids", "body"])

    kind = rows.schema["row"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"row {kind}, role string, ids array<int>, body int").select("row.*", "role", "ids", "body")
    before = F.sum(F.size("ids").cast("long")).over(Window.partitionBy("conv_id").orderBy("turn", "role", "ids").rowsBetween(Window.unboundedPreceding, -1))
    placed = encoded.withColumn("start", F.coalesce(before, F.lit(0)))
    text_at, ends = F.col("start") + F.col("body"), F.col("start") + F.size("ids") - 1
    return placed.select("conv_id", "turn", "ids", "start", text_at.alias("loss_from"), F.when(F.col("role") == TRAINED_ROLE, ends).otherwise(text_at).alias("loss_to"))


def chat_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted turns back and sum up each chat.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of
    all roles and texts and of the text under the mask, and the length of the chat shown as text.
    A chat's turns pass through one after the other, so its length is not bound by memory.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        now, sums, done = None, None, []

        def close() -> None:
            if sums:
                done.append((now, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in batches:
            for conv, ids, start, a, b in zip(*(batch[c] for c in ("conv_id", "ids", "start", "loss_from", "loss_to")), strict=True):
                conv, ids, start = conv.as_py(), ids.values.to_numpy(), start.as_py()
                if sums is None or conv != now:
                    close()
                    now, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = codec.decode(ids)
                loss = unescape(codec.text(ids[a.as_py() - start : b.as_py() - start]))
                sums[0] += 1
                sums[1].update(f"{role}\n{unescape(text)}\n".encode())
                sums[2] += len(loss)
                sums[3].update(loss.encode())
                sums[4] += len(role) + len(text) + sum(map(len, MARKS))
            yield flush()
            done.clear()
        close()
        yield flush()

    ordered = turns.select(F.col("conv_id").cast("long"), "ids", "start", "loss_from", "loss_to").repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
