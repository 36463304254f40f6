"""Token counts of texts without their token ids.

Text is taken as its space-separated pieces of text ("pre-tokens"), which a tokenizer that drops
white space encodes independently. Each task keeps a table from pre-token to its number of tokens,
asks the tokenizer only about pre-tokens the table lacks, and joins the table to how often each
pre-token occurs in a document.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.texts import slices
from tidemark.sources.raw import read_source

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
#: Pre-tokens that a task remembers before it starts its table anew.
TABLE_SIZE = 500_000


class PieceTable:
    """Number of tokens of each pre-token seen so far."""

    def __init__(self, tokenizer: Tokenizer, size: int = TABLE_SIZE):
        self.tokenizer, self.size, self.pieces = tokenizer, size, {}

    def totals(self, documents: list[Counter]) -> list[int]:
        """Tokens of each document, given its pre-tokens' frequencies."""
        new = list(set().union(*documents) - self.pieces.keys())
        if len(self.pieces) + len(new) > self.size:
            self.pieces = {}
            new = list(set().union(*documents))
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)
        self.pieces.update(zip(new, map(len, encoded), strict=True))
        return [sum(n * self.pieces[w] for w, n in d.items()) for d in documents]


def count_tokens(docs: DataFrame, keep: list[str], vocabulary: str) -> DataFrame:
    """For every row of ``docs``: its columns ``keep`` as the struct ``row``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the text of a tokenizer file whose tokens never span white space. Texts are not
    cut; NULL counts as empty; special strings in a text count as the tokenizer takes them by default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        table = PieceTable(tokenizer)
        for batch in batches:
            sizes, tokens = [], []
            for _, texts in slices(batch["text"]):
                data, ends = texts.data.tobytes(), texts.offsets.tolist()
                sizes += [b - a for a, b in zip(ends, ends[1:], strict=False)]
                tokens += table.totals([Counter(data[a:b].split()) for a, b in zip(ends, ends[1:], strict=False)])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["row", "n_bytes", "n_tokens"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    return rows.mapInArrow(count, rows.select("row").schema.add("n_bytes", "long").add("n_tokens", "long"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2,048 tokens.

    ``vocabulary`` is the path of the tokenizer file, by default the word vocabulary in TOKENIZER_DIR.
    """
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    counted = count_tokens(read_source(spark, folder, "documents"), ["doc_id"], path.read_text(encoding="utf-8"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
