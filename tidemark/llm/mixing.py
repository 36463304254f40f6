"""Document sampling rates that hold the unwanted domains of a corpus to their target shares.

Documents belong to domains by degrees. A regression on signs in the text, learned from a table of
labelled documents, gives each document a probability for every domain; its tokens count towards the domains
in these proportions. Projected gradient descent then finds a rate between 0 and 1 for every document
so that the wanted domain's expected tokens stay and no other domain has more than its share. Each step needs one distributed sum per domain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import once, sample_of
from tidemark.sources.raw import read_source

#: Domains told from the label table's columns, the wanted one first, with the share of tokens that it should have or that the others may have.
DOMAINS = {"good": "toxic = 0 and quality = 1", "poor": "toxic = 0 and quality = 0", "toxic": "toxic = 1"}
TARGETS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
#: Labelled documents to learn from at most, and signs that the classifier keeps.
TRAINING_ROWS, SIGNS = 4000, 200
#: Nats of evidence about the domains that a sign has to give for each labelled document.
LEAST_TOLD = 0.004
STEPS = 40

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass
class DomainModel:
    """Score of each domain for a text without signs, and what each sign found in a text adds to it."""

    names: list[str]
    prior: list[float]
    signs: dict[str, list[float]]


def text_signs(text: str = "text") -> Column:
    """Struct of ``n_tokens``, the words of a text, and ``signs``, each at most once.

    Signs are the text's lower-case words, and how dense its symbols are and how varied its words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]", ""))

    def signs(words: Column) -> Column:
        level = lambda name, count: F.concat(F.lit(name), F.least(F.floor(count * 10 / F.greatest(F.size(words), F.lit(1))), F.lit(10)).cast("string"))
        found = once(F.array_distinct(words), lambda seen: F.concat(seen, F.array(level("#symbols ", symbols), level("#distinct ", F.size(seen)))))
        return F.struct(F.size(words).cast("long").alias("n_tokens"), found.alias("signs"))

    return once(F.filter(F.split(F.lower(whole), _SEPARATORS), lambda w: w != ""), signs)


def fit(docs: DataFrame, labels: DataFrame, domains: dict[str, str] = DOMAINS, rows: int = TRAINING_ROWS, signs: int = SIGNS) -> DomainModel:
    """Learn from at most ``rows`` labelled documents, picked by a hash of the id.

    Keeps the ``signs`` signs that tell most about the domains. Without labelled rows all domains are alike.
    """
    names = list(domains)
    domain = F.coalesce(*(F.when(F.expr(rule), F.lit(name)) for name, rule in domains.items()))
    labelled = labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")
    picked = sample_of(labelled.groupBy("doc_id").agg(F.min("domain").alias("domain")), rows, "doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    learned = texts.select("domain", text_signs().alias("told")).select("domain", "told.signs").checkpoint()
    totals = {r[0]: r[1] for r in learned.groupBy("domain").count().collect()}
    sizes = [totals.get(n, 0) for n in names]
    counts = learned.select("domain", F.explode("signs").alias("sign")).groupBy("sign").agg(*(F.sum((F.col("domain") == n).cast("long")).alias(n) for n in names))
    rate = {n: (F.col(n) + 0.5) / (size + 1) for n, size in zip(names, sizes, strict=True)}
    overall = sum(F.col(n) for n in names) / max(1, sum(sizes))
    told = sum(F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (size * overall))).otherwise(0.0) for n, size in zip(names, sizes, strict=True) if size)
    best = counts.withColumn("told", told).where(F.col("told") >= LEAST_TOLD * sum(sizes)).orderBy(F.desc("told"), "sign").limit(signs).collect() if any(sizes) else []
    chosen = [r["sign"] for r in best]
    rows_seen = learned.select("domain", F.array_intersect("signs", _strings(chosen))).collect()
    place = {sign: k for k, sign in enumerate(chosen)}
    x, y = np.zeros((len(rows_seen), len(chosen) + 1)), np.zeros((len(rows_seen), len(names)))
    for k, (domain_name, found) in enumerate(rows_seen):
        x[k, [place[s] for s in found]] = 1
        y[k, names.index(domain_name)] = 1
    x[:, -1] = 1
    weights = regression(x, y)
    return DomainModel(names, weights[-1].tolist(), dict(zip(chosen, weights[:-1].tolist(), strict=True)))


def regression(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 0.4) -> np.ndarray:
    """Softmax regression of class indicators ``y`` on ``x`` by accelerated gradient descent; a weight per column and class.

    The ``penalty`` on large weights counts as much as so many rows, so it matters most where rows are few.
    """
    weights = ahead = np.zeros((x.shape[1], y.shape[1]))
    if not len(x):
        return weights
    rate = 2 * len(x) / np.linalg.norm(x, 2) ** 2
    for step in range(steps):
        score = x @ ahead
        likely = np.exp(score - score.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        after = ahead - rate * (x.T @ (likely - y) / len(x) + penalty / len(x) * ahead)
        weights, ahead = after, after + step / (step + 3) * (after - weights)
    return weights


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _add(k: int) -> Callable[[Column, Column], Column]:
    return lambda total, weights: total + weights[k]


def membership(model: DomainModel, text: str = "text") -> Column:
    """Struct of a text's ``n_tokens`` and ``share``, its probability for each of the model's domains."""
    domains = range(len(model.names))

    def shares(found: Column) -> Column:
        scores = F.array(*(F.aggregate(found, F.lit(model.prior[k]), _add(k)) for k in domains))
        raised = once(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return once(raised, lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))

    def told(x: Column) -> Column:
        if model.signs:
            weights = F.create_map(*(c for sign, w in model.signs.items() for c in (F.lit(sign), F.array(*map(F.lit, w)))))
            found = F.transform(F.array_intersect(x["signs"], _strings(list(model.signs))), lambda sign: weights[sign])
        else:
            found = F.array().cast("array<array<double>>")
        return F.struct(x["n_tokens"].alias("n_tokens"), once(found, shares).alias("share"))

    return once(text_signs(text), told)


def rate_after(steps: list[list[float]], share: Column) -> Column:
    """A document's rate after gradient ``steps`` from 1, kept between 0 and 1 at each."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    down = lambda rate, move, own: rate - sum(move[k] * own[k] for k in range(len(steps[0])))
    return once(share, lambda own: F.aggregate(moves, F.lit(1.0), lambda rate, move: F.least(F.lit(1.0), F.greatest(F.lit(0.0), down(rate, move, own)))))


def goals(have: list[float], targets: list[float]) -> list[float]:
    """Tokens to keep of each domain: all of the first, and of each other at most its target's share of what is kept."""
    rarest = sorted(range(1, len(have)), key=lambda k: have[k] / targets[k] if targets[k] else np.inf)
    whole = lambda n: (have[0] + sum(have[k] for k in rarest[:n])) / (1 - sum(targets[k] for k in rarest[n:]))
    total = min(map(whole, range(len(have))))
    return [have[0], *(min(h, t * total) for h, t in zip(have[1:], targets[1:], strict=True))]


def solve(members: DataFrame, targets: list[float], steps: int = STEPS) -> list[list[float]]:
    """Gradient steps that keep the first domain's tokens and thin out each other domain that has more than its share.

    A domain with less than its share stays as it is and changes no rate.
    """
    size = len(targets)
    totals = lambda taken: [x or 0.0 for x in members.agg(*(F.sum(F.col("n_tokens") * F.col("share")[k] * rate_after(taken, F.col("share"))) for k in range(size))).first()]
    have = totals([])
    if not have[0]:
        return []
    goal = goals(have, targets)
    taken: list[list[float]] = []
    for _ in range(steps):
        off = [(now - g) / h if k == 0 or g < h else 0.0 for k, (now, g, h) in enumerate(zip(totals(taken), goal, have, strict=True))]
        if max(map(abs, off)) < 0.001:
            break
        taken.append(off)
    return taken


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its tokens, its probability for each domain and its sampling rate.

    A text that is NULL or empty has no tokens; its rate follows from its form alone.
    """
    docs = read_source(spark, folder, "documents")
    model = fit(docs, read_source(spark, folder, "labels"))
    members = docs.select("doc_id", membership(model).alias("own")).select("doc_id", "own.*").checkpoint()
    steps = solve(members, [TARGETS[n] for n in model.names]) if model.signs else []
    return members.select("doc_id", "n_tokens", *(F.col("share")[k].alias(n) for k, n in enumerate(model.names)), rate_after(steps, F.col("share")).alias("rate"))


def sample_to_targets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a draw by their rates keeps, with their columns as they are.

    The draw is a hash of ``doc_id`` and text, so a rerun keeps the same rows. Labels that tell
    nothing about the texts leave all rows.
    """
    model = fit(docs, labels)
    if not model.signs:
        return docs
    steps = solve(docs.select(membership(model).alias("own")).select("own.*").checkpoint(), [TARGETS[n] for n in model.names])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(2**53)
    return docs.where(draw < rate_after(steps, membership(model)["share"]))
