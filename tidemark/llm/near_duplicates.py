"""Near-duplicate documents by a forest of sorted MinHash signatures.

Documents are sets of word shingles. Equal sets are folded into one first. Each remaining set
gets a MinHash signature, and the signatures are sorted in several orders, each led by other
hashes: in every order, sets that share a long prefix lie side by side. A stretch of neighbours
with a common prefix is compared by signature; where it is crowded the prefix grows, so depth
follows the density of each region. Pairs that look alike are confirmed on the full sets, and
the confirmed links are joined into components.

Only components matter, so not every pair has to be confirmed. A first search hands on two partners of each set
in a region, the most alike and the first by id, which joins most groups. A second one looks only at regions that
still hold more than one component, and only at pairs between components. It leaves out crowds; their sets are then looked up by their rarest shingles: two sets
that overlap enough share one of these. They are compared in blocks inside the tasks, which finds every link that is
left between components without a row for each pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.id_filter import may_hold
from tidemark.llm.texts import NOT_SPACE, Texts, find_words, mix, run_hashes, slices
from tidemark.sources.raw import read_source

SHINGLE_WORDS = 5
PERCENT = 75
#: In 8 orders, two sets that overlap by just 75 % never share a leading value in 1 of 65,000 cases; more alike ones still less.
ORDERS, DEPTH = 8, 15
HASHES = ORDERS * DEPTH
#: How many of the most common shingles the join on rare shingles keeps in mind.
COMMON = 200_000
#: Most sets of a region that are compared with each other; a larger one is split by a longer prefix.
REGION = 512
#: A set that looks like more others of a region than these is in a crowd, which is left to the exact search.
CROWD = 16
#: The exact search compares sets in blocks of about so many shingles in all, with so many visitors a task.
BLOCK_SHINGLES, VISITORS = 1 << 16, 4096
#: Sets of a large region that all its others are compared with, those nearest to its common signature.
PIVOTS = 8
_CARRY, _PAIRS = 20_000, 1 << 20

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: Texts, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than ``length`` words make one shingle, none make none."""
    words = find_words(texts, NOT_SPACE)
    runs = run_hashes(words.hashes, length)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= length:
            part = np.sort(runs[a : b - length + 1])
            first = np.empty(len(part), bool)
            first[0], first[1:] = True, part[1:] != part[:-1]
            out.append(part[first])
        else:
            out.append(run_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, a row of 32-bit values each."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(values * factor, starts) >> np.uint64(32)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signed, low = [], [], [], []
        for _, texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            full = [s for s in sets if len(s)]
            made = signatures(full) if full else np.zeros((0, HASHES), np.uint32)
            rows = iter(zip(made.astype(">u4"), made.astype(np.uint8), strict=True))
            for s in sets:
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                both = next(rows) if len(s) else None
                signed.append(both and both[0].tobytes())
                low.append(both and both[1].tobytes())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signed, pa.binary()), pa.array(low, pa.binary())], ["doc_id", "n_shingles", "digest", "signature", "low"])


def looks_alike(hashes: int) -> float:
    """Share of equal signature values from which a pair is confirmed on its full sets: 4.3 standard deviations below the threshold."""
    share = PERCENT / 100
    return share - 4.3 * (share * (1 - share) / hashes) ** 0.5


def _alike(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of each of ``rows`` to each of ``others`` from the low bytes of their signatures."""
    same = np.empty((len(rows), len(others)), np.float32)
    hashes = rows.shape[1]
    step = max(1, (1 << 22) // (len(others) * hashes))
    for at in range(0, len(rows), step):
        same[at : at + step] = np.count_nonzero(rows[at : at + step, None, :] == others[None, :, :], axis=2)
    return (same / hashes - 1 / 256) / (1 - 1 / 256)


@dataclass
class Rows:
    """Neighbours in one order: id, component, leading signature values, low bytes of the whole signature."""

    ids: np.ndarray
    components: np.ndarray
    prefix: np.ndarray
    low: np.ndarray

    def part(self, a: int, b: int) -> Rows:
        return Rows(*(x[a:b] for x in vars(self).values()))

    def join(self, more: Rows) -> Rows:
        return Rows(*(np.concatenate(x) for x in zip(vars(self).values(), vars(more).values(), strict=True)))


def region_pairs(rows: Rows, tree: int, first: bool, depth: int = 1) -> Iterator[np.ndarray]:
    """Pairs of ids worth confirming among rows of order ``tree`` that share ``depth`` leading values.

    In the ``first`` search each row hands on its most alike other and the first by id of those that look alike, later
    all that look alike and are in other components. A row in a crowd is paired with itself; it hands on others only
    in the first search, in one of the orders. A region that is too large to compare in full counts as a crowd; the first search splits it.
    """
    n, ids = len(rows.ids), rows.ids
    if (rows.components == rows.components[0]).all():
        return
    hashes, turn = rows.low.shape[1], ids % ORDERS == tree
    if n > REGION:
        if not first:
            return
        yield np.stack([ids, ids], 1)
        common = np.array([np.bincount(rows.low[:, k], minlength=256).argmax() for k in range(hashes)], np.uint8)
        central = np.argpartition(-np.count_nonzero(rows.low == common, axis=1), PIVOTS)[:PIVOTS]
        near = _alike(rows.low[turn], rows.low[central])
        near[ids[turn, None] == ids[central]] = 0
        some = near.max(1, initial=0) >= looks_alike(hashes)
        yield np.stack([ids[turn][some], ids[central[near[some].argmax(1)]]], 1)
        if depth < DEPTH:
            cuts = np.flatnonzero(rows.prefix[1:, depth] != rows.prefix[:-1, depth]) + 1
            for a, b in zip([0, *cuts], [*cuts, n], strict=True):
                yield from region_pairs(rows.part(a, b), tree, first, depth + 1)
        return
    by_id = np.argsort(ids)
    rows, ids, turn = Rows(*(x[by_id] for x in vars(rows).values())), ids[by_id], turn[by_id]
    near = _alike(rows.low, rows.low)
    near[rows.components[:, None] == rows.components] = 0
    near[near < looks_alike(hashes)] = 0
    others = np.count_nonzero(near, axis=1)
    crowd = others > CROWD
    yield np.stack([ids[crowd], ids[crowd]], 1)
    if first:
        some = np.flatnonzero((others > 0) & (~crowd | turn))
        for other in (near[some].argmax(1), (near[some] > 0).argmax(1)):
            yield np.stack([ids[some], ids[other]], 1)
        return
    a, b = np.nonzero(near * ~crowd[:, None])
    yield np.stack([ids[a], ids[b]], 1)


def _neighbours(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
    """Pairs worth confirming from rows sorted by order and signature, region by region.

    A region at either end of the rows may go on in another task; its rows are also paired with themselves.
    """

    def batch_of(found: list[np.ndarray]) -> pa.RecordBatch:
        both = np.unique(np.sort(np.concatenate([np.zeros((0, 2), np.int64), *found]), 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0], pa.int64()), pa.array(both[:, 1], pa.int64())], ["a", "b"])

    def pairs(rows: Rows, trees: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for k in np.flatnonzero(np.diff(edges) > 1):
            for some in region_pairs(rows.part(edges[k], edges[k + 1]), int(trees[edges[k]]), first):
                found.append(some)
                size += len(some)
                if size > _PAIRS:
                    yield batch_of(found)
                    found, size = [], 0
        yield batch_of(found)

    def cut(rows: Rows) -> pa.RecordBatch:
        return batch_of([np.stack([rows.ids, rows.ids], 1)])

    held, trees, parted = None, None, True
    for batch in batches:
        if not len(batch):
            continue
        now = Rows(
            batch["doc_id"].to_numpy(zero_copy_only=False),
            batch["component"].to_numpy(zero_copy_only=False),
            np.frombuffer(b"".join(batch["prefix"].to_pylist()), ">u4").reshape(-1, DEPTH),
            np.frombuffer(b"".join(batch["low"].to_pylist()), np.uint8).reshape(len(batch), -1),
        )
        tree = batch["tree"].to_numpy(zero_copy_only=False)
        held, trees = (now, tree) if held is None else (held.join(now), np.concatenate([trees, tree]))
        cuts = np.flatnonzero((trees[1:] != trees[:-1]) | (held.prefix[1:, 0] != held.prefix[:-1, 0])) + 1
        edges = np.concatenate([[0], cuts])
        if parted and len(edges) > 1:
            yield cut(held.part(0, edges[1]))
            parted = False
        if len(trees) - edges[-1] > _CARRY:
            yield cut(held.part(edges[-1], len(trees)))
            edges, parted = np.append(edges, len(trees)), True
        yield from pairs(held, trees, edges)
        held, trees = (held.part(edges[-1], len(trees)), trees[edges[-1] :]) if edges[-1] < len(trees) else (None, None)
    if held is not None:
        yield cut(held)
        yield from pairs(held, trees, np.array([0, len(trees)]))


def candidates(sets: DataFrame, first: bool = True) -> DataFrame:
    """Pairs (a, b) of ``sets`` (doc_id, component, signature, low) in different components that look alike.

    (a, a) says that ``a`` may have others. See :func:`region_pairs` for ``first``.
    """
    each = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")
    prefix = F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})").alias("prefix")
    region = F.xxhash64("tree", F.substring("prefix", 1, 4))
    # Only sets that share a leading value with another component are sorted with their signatures.
    leading = sets.select("component", "signature", each).select("component", "tree", prefix).select("component", region.alias("region"))
    mixed = leading.groupBy("region").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("region").checkpoint()
    trees = sets.select("doc_id", "component", "signature", "low", each).select("tree", prefix, "low", "doc_id", "component").where(may_hold(mixed)(region))
    ordered = trees.repartitionByRange("tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")
    return ordered.mapInArrow(partial(_neighbours, first=first), "a long, b long").distinct()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(texts)).view(np.int64))], ["shingle"])


def most_common(shingles: np.ndarray, common: np.ndarray, seen: np.ndarray) -> int:
    """The shingle of a set that was seen most often; texts of one template mostly agree on it."""
    if not len(shingles):
        return 0
    if not len(common):
        return int(shingles[0])
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    return int(shingles[np.where(common[at] == shingles, seen[at], 0).argmax()])


def rarest_first(shingles: np.ndarray, common: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The shingles that a set needs to share one of with any set it overlaps enough with.

    They are its first in an order that is the same for all sets: by how often a shingle was ``seen``
    among the ``common`` ones (sorted), then by value.
    """
    often = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        often = np.where(common[at] == shingles, seen[at], 0)
    return shingles[np.lexsort((shingles, often))][: len(shingles) - -(-PERCENT * len(shingles) // 100) + 1]


def _rare(batches: Iterator[pa.RecordBatch], common: np.ndarray, seen: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            first = [rarest_first(s, common, seen) for s in sets]
            usual = [most_common(s, common, seen) for s in sets]
            counts = [len(f) for f in first]
            place = np.concatenate([np.arange(n) for n in counts])
            ids, components = (np.repeat(batch[c].slice(row, len(texts)).to_numpy(zero_copy_only=False), counts) for c in ("doc_id", "component"))
            columns = [np.concatenate(first).view(np.int64), ids, components, np.repeat([len(s) for s in sets], counts), place, np.repeat(np.array(usual, np.uint64).view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shingle", "doc_id", "component", "size", "place", "usual"])


class Block:
    """Sets that others are compared with at once, by an index from shingles to the sets that hold them."""

    def __init__(self) -> None:
        self.sets, self.ids, self.of, self.values, self.joined = [], [], [], None, {}

    def add(self, doc: int, component: int, shingles: np.ndarray) -> None:
        self.sets.append(shingles)
        self.ids.append(doc)
        self.of.append(component)

    def links(self, component: int, shingles: np.ndarray) -> list[int]:
        """Members that ``shingles`` overlap enough with, one of each component that no earlier link of the block joins to theirs."""
        if not self.sets:
            return []
        if self.values is None:
            every, self.sizes = np.concatenate(self.sets), np.array([len(s) for s in self.sets])
            order = np.argsort(every)
            self.values, self.owners, self.components = every[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order], np.array(self.of)
        low, high = np.searchsorted(self.values, shingles), np.searchsorted(self.values, shingles, "right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.owners[at], minlength=len(self.sizes))
        linked = np.flatnonzero((100 * shared >= PERCENT * (len(shingles) + self.sizes - shared)) & (self.components != component))
        found = []
        for k in linked[np.unique(self.components[linked], return_index=True)[1]]:
            here, there = self.top(component), self.top(int(self.components[k]))
            if here != there:
                self.joined[here] = there
                found.append(self.ids[k])
        return found

    def top(self, component: int) -> int:
        while (up := self.joined.get(component, component)) != component:
            self.joined[component] = self.joined.get(up, up)
            component = up
        return component


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the visitors of each block and its members, which come first."""
    held, block = None, Block()
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("home", "part", "salt", "visitor", "doc_id", "component")), strict=True))
        found = []
        for row, texts in slices(batch["text"]):
            for (*key, visitor, doc, component), shingles in zip(keys[row : row + len(texts)], shingle_sets(texts), strict=True):
                if key != held:
                    held, block = key, Block()
                if visitor:
                    found += [(doc, other) for other in block.links(component, shingles)]
                else:
                    block.add(doc, component, shingles)
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def links_by_rare_shingles(texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all components of ``texts`` (doc_id, component, text) with sets that overlap enough.

    Sets are put in blocks, by component where it is large, else by their most common shingle. Each set visits the
    blocks where a set of another component shares one of its rare shingles, and is compared with all members there.
    Only links leave the task, so that a crowd costs rows by its blocks, not by its pairs.
    """
    counted = texts.select("text").mapInArrow(_shingles, "shingle long")
    counted = counted.groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON).collect()
    common, seen = np.array([r[0] for r in counted], np.int64).view(np.uint64), np.array([r[1] for r in counted], np.int64)
    order = np.argsort(common)
    rare = texts.select("doc_id", "component", "text").mapInArrow(partial(_rare, common=common[order], seen=seen[order]), "shingle long, doc_id long, component long, size long, place long, usual long").checkpoint()

    sets = rare.where("place = 0").select("doc_id", "component", "size", "usual")
    large = sets.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > CROWD).select("component", F.lit(True).alias("large"))
    homes = sets.join(large, "component", "left").withColumn("home", F.expr("if(large, xxhash64(component), usual)"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    homes = homes.join(parts, "home").select("doc_id", "component", "home", F.expr("pmod(xxhash64(doc_id), parts)").alias("part")).checkpoint()

    # A shingle whose sets are all in one component has nothing left to find, however many they are.
    mixed = rare.groupBy("shingle").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last").select("shingle")
    rare = rare.join(mixed, "shingle", "left_semi")
    held = rare.join(homes.select("doc_id", "home", "part"), "doc_id").groupBy("shingle", "home", "part").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.expr("size - place")).alias("left")
    )
    small = rare.where(f"{100 + PERCENT} * (size - place) >= {2 * PERCENT} * size").select("shingle", "doc_id", "component", "size")
    fits = f"(first != component or last != component) and most >= size and {PERCENT} * least <= 100 * size and {100 + PERCENT} * left >= {2 * PERCENT} * size"
    visits = small.join(held, "shingle").where(fits).select("doc_id", "component", "home", "part").distinct().checkpoint()

    salts = visits.groupBy("home", "part").agg(F.ceil(F.count("*") / VISITORS).alias("salts"))
    members = homes.join(salts, ["home", "part"]).withColumn("salt", F.explode(F.expr("sequence(0L, salts - 1)"))).withColumn("visitor", F.lit(False))
    visitors = visits.join(salts, ["home", "part"]).withColumn("salt", F.expr("pmod(xxhash64(doc_id), salts)")).withColumn("visitor", F.lit(True))
    columns = ["home", "part", "salt", "visitor", "doc_id", "component"]
    both = members.select(columns).union(visitors.select(columns)).join(texts.select("doc_id", "text"), "doc_id")
    placed = both.select(*columns, "text").repartition("home", "part", "salt").sortWithinPartitions("home", "part", "salt", "visitor")
    return placed.mapInArrow(_compare, "a long, b long")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = [s for _, t in slices(batch["text_a"]) for s in shingle_sets(t)]
        right = [s for _, t in slices(batch["text_b"]) for s in shingle_sets(t)]
        linked = []
        for s, t in zip(left, right, strict=True):
            common = len(s) + len(t) - len(np.unique(np.concatenate([s, t])))
            linked.append(100 * common >= PERCENT * (len(s) + len(t) - common))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def texts_of(docs: DataFrame, named: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id`` of ``named``."""
    named = named.select("doc_id")
    return docs.where(may_hold(named)(F.col("doc_id"))).join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def ids_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets overlap enough."""
    texts = texts_of(docs, ids_in(pairs))
    sided = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def one_of_each_set(signed: DataFrame) -> DataFrame:
    """The row of ``signed`` (doc_id, digest, signature, low) with the smallest ``doc_id`` of each digest.

    Signatures are shuffled only where a digest repeats.
    """
    columns = ["digest", "doc_id", "signature", "low"]
    digest = F.xxhash64("digest")
    repeated = may_hold(signed.groupBy("digest").count().where("count > 1").select(digest.alias("digest")).checkpoint())(digest)
    folded = signed.where(repeated).groupBy("digest").agg(F.min(F.struct("doc_id", "signature", "low")).alias("first"))
    return signed.where(~repeated).select(columns).union(folded.select("digest", "first.*").checkpoint())


def find_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row with a ``doc_id`` and ``text``.

    Documents whose sets of distinct shingles overlap by 75 % of their union or more are linked;
    a component is what links reach, named by its smallest ``doc_id``. A document without words is
    linked with nothing. Rows that repeat a ``doc_id`` and text get the same result. A NULL
    ``doc_id`` stays NULL.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = docs.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, signature binary, low binary").checkpoint()
    sets = one_of_each_set(signed.where("digest is not null and doc_id is not null"))

    def with_components(rows: DataFrame) -> DataFrame:
        return rows.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    def joined_with(more: DataFrame) -> DataFrame:
        known = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected_components(known.union(confirmed(docs, more)))

    pairs = candidates(sets.withColumn("component", F.col("doc_id"))).checkpoint()
    reached = connected_components(confirmed(docs, pairs.where("a < b")))

    near = sets.drop("digest").where(may_hold(ids_in(pairs))(F.col("doc_id")))
    again = candidates(with_components(near).checkpoint(), first=False).checkpoint()
    more = again.where("a < b").join(pairs, ["a", "b"], "left_anti").checkpoint()
    if not more.isEmpty():
        reached = joined_with(more)
    left_out = again.union(pairs).where("a = b").select(F.col("a").alias("doc_id")).distinct().checkpoint()
    # Crowds are mostly joined by now, so the exact search looks only between them and what lies near them.
    apart = with_components(texts_of(docs.where("text is not null"), left_out)).checkpoint()
    known = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    reached = connected_components(known.union(links_by_rare_shingles(apart)))

    named_sets = sets.select("digest", F.col("doc_id").alias("node")).join(reached, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(named_sets, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one that stays."""
    return find_groups(read_source(spark, folder, "documents")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with its columns as they are; a row without ``doc_id`` stays.

    Rows that repeat both ``doc_id`` and text count as one.
    """
    gone = find_groups(docs).where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    concerned = may_hold(gone.union(repeated))(F.col("doc_id"))
    left = docs.where(concerned).join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return docs.where(~concerned).union(left.select(docs.columns))
