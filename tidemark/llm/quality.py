"""Quality rules as a table of thresholds, compiled into one projection.

A text is split into words once; every measure and rule is a column expression over the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import once
from tidemark.sources.raw import read_source

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = """
a and are as at be by for from in is it of on or that the this to was with
au avec dans de des du en est et la le les pas pour que qui sur un une
als auf das dem den der des die ein eine für ist mit nicht sich und von zu
al con del el en es la las los no para por que se su un una y
""".split()

#: (ratio, least, most); None is no bound. A text passes if every ratio lies within its bounds.
RULES = [
    ("word_length", 2.0, 12.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.4),
    ("words_per_line", 1.5, None),
]

_SPACE = r"[\x20\x09-\x0D]+"


def _repeat_words(words: Column) -> Column:
    """Words inside any three-word window that occurs more than once; windows are told apart by a 64-bit hash."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))
    repeated = once(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
    new = once(F.sort_array(F.transform(repeated, lambda x: x["i"])), lambda at: F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))))
    return F.when(F.size(words) < 3, 0).otherwise(F.aggregate(new, F.lit(0), lambda a, b: a + b)).cast("long")


def measures(text: str = "text") -> Column:
    """Struct of a text's counts; NULL counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\u000b\f\r", "    "))) > 0)
    stop = F.array(*map(F.lit, sorted(set(STOP_WORDS))))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            once(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w)))).cast("long").alias("n_stop_words"),
        )

    return once(F.filter(F.split(whole, _SPACE), lambda w: w != ""), of_words)


def ratios(m: str = "m") -> dict[str, Column]:
    """The ratios that rules speak of, from the struct that ``measures`` gives."""
    words, lines = F.greatest(F.col(f"{m}.n_words"), F.lit(1)), F.greatest(F.col(f"{m}.lines.all"), F.lit(1))
    return {
        "word_length": F.col(f"{m}.word_chars") / words,
        "symbols_per_word": F.col(f"{m}.n_symbols") / words,
        "stop_word_share": F.col(f"{m}.n_stop_words") / words,
        "repeated_line_share": F.col(f"{m}.lines.repeated") / lines,
        "words_per_line": F.col(f"{m}.n_words") / lines,
    }


def passes(rules: list[tuple[str, float | None, float | None]] = RULES, m: str = "m") -> Column:
    """Whether all rules hold, as one expression."""
    values, verdict = ratios(m), F.lit(True)
    for name, least, most in rules:
        if least is not None:
            verdict = verdict & (values[name] >= least)
        if most is not None:
            verdict = verdict & (values[name] <= most)
    return verdict


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document.

    A document fails outright with fewer than 50 words or with more than half of its words in
    repeated three-word windows; otherwise the rule table decides.
    """
    counted = read_source(spark, folder, "documents").select("doc_id", measures().alias("m"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return counted.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.repeated").alias("n_dup_lines"), "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & passes()).alias("kept"), *(c.alias(n) for n, c in ratios().items()),
    )
