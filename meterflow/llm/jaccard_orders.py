"""Documents linked by word-shingle Jaccard similarity, filtered under several token orders.

If two sets are similar enough, then under every global order of the tokens
their first few tokens have one in common.  So a pair has to pass this test
under all of these orders before its sets are compared:

* by rarity, tested by a join: tokens that one document holds alone drop out at
  once, and with them most documents.  The order covers a fixed share of all
  tokens, those with the smallest hashes, so only that share is ever moved.
* by falling hash and by a second hash, tested where candidates meet.

Exact copies are one candidate.  In a large corpus most documents share some
rare token with an unrelated one.  So candidates also compare sketches, which
count each set's tokens in a few bins: similar sets have similar counts.  Those
that are connected by shared tokens and similar sketches meet in one task, or,
when there are too many, block by block.  There a search
from neighbour to neighbour compares each document only with those not yet
reached, so a large group of near copies never makes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.files import stored
from meterflow.session import ship_package

#: Shingle length in words, and the least similarity in hundredths, unless others are asked for.
WORDS, LEAST = 3, 90
#: Share of all tokens that the order by rarity ranks first, as a multiple of the share that similar sets can differ in.
RANKED = 1.6
#: Bins of a sketch.
BINS = 64
#: Documents with a common first token whose sketches are compared; more of them are taken for one group as they are.
SKETCHED = 30_000
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words in ``text``, A-Z in lower case.

    Fewer words are one shingle; without words there is none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    factors = _MIX[0] ** np.arange(1, size + 1, dtype=np.uint64)
    if len(h) >= size:
        h = sum(h[k:len(h) - size + 1 + k] * factors[k] for k in range(size))
    elif len(h):
        h = np.array([(h * factors[:len(h)]).sum() + np.uint64(len(h))], np.uint64)
    h ^= h >> np.uint64(29)
    h *= _MIX[1]
    h ^= h >> np.uint64(32)
    return np.unique(h)


def prefix_size(n, least: int = LEAST):
    """How many first tokens of a set of ``n`` can't all be missing from a similar set."""
    return n - (least * n + 99) // 100 + 1


class Neighbours:
    """Sets of one group, compared with one member at a time."""

    def __init__(self, sets: list[np.ndarray], least: int = LEAST):
        self._least = least
        self.sizes = np.array([len(s) for s in sets])
        tokens, dense = np.unique(np.concatenate(sets), return_inverse=True)
        self._marks = np.zeros(len(tokens), bool)
        starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        take = prefix_size(self.sizes, least)
        # falling hashes are the ends of the sorted sets; the second hash is another order of the same tokens
        second = np.argsort(np.argsort(tokens * _MIX[2]))
        ends = [dense[a + n - p:a + n] for a, n, p in zip(starts, self.sizes, take)]
        seconds = [(own := dense[a:a + n])[np.argpartition(second[own], p - 1)[:p]]
                   for a, n, p in zip(starts, self.sizes, take)]
        self._orders = [self._flat(ends), self._flat(seconds)]
        self._all = (dense, starts, self.sizes)

    @staticmethod
    def _flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for p in parts])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes

    def _shared(self, table, one: int, others: np.ndarray) -> np.ndarray:
        """Number of tokens that ``one`` shares with each of ``others``."""
        tokens, starts, sizes = table
        own = tokens[starts[one]:starts[one] + sizes[one]]
        self._marks[own] = True
        lengths = sizes[others]
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        places = np.arange(lengths.sum()) + np.repeat(starts[others] - first, lengths)
        found = np.add.reduceat(self._marks[tokens[places]].astype(np.int64), first)
        self._marks[own] = False
        return found

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that are similar to ``one``."""
        n, sizes = self.sizes[one], self.sizes[others]
        others = others[100 * np.minimum(sizes, n) >= self._least * np.maximum(sizes, n)]
        for order in self._orders:
            if len(others):
                others = others[self._shared(order, one, others) > 0]
        if not len(others):
            return others
        both = self._shared(self._all, one, others)
        return others[100 * both >= self._least * (n + self.sizes[others] - both)]


def group_links(sets: list[np.ndarray], least: int = LEAST) -> np.ndarray:
    """For each set, the number of the first set that links lead to."""
    near = Neighbours(sets, least)
    group = np.arange(len(sets))
    left = np.arange(len(sets))
    while len(left):
        seed, left = left[0], left[1:]
        waiting = [seed]
        while waiting and len(left):
            found = near.linked(waiting.pop(), left)
            group[found] = seed
            waiting += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return group


def sketch(tokens: np.ndarray) -> bytes:
    """How many ``tokens`` fall into each bin, 255 at most."""
    return np.minimum(np.bincount((tokens % np.uint64(BINS)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the first member of each place's group, after the groups of each pair of places have been joined."""
    while len(apart := np.flatnonzero(group[a] != group[b])):
        one, other = group[a[apart]], group[b[apart]]
        np.minimum.at(group, np.maximum(one, other), np.minimum(one, other))
        while (group != (nearer := group[group])).any():
            group = nearer
    return group


def sketch_groups(token: np.ndarray, n: np.ndarray, sketches: np.ndarray, least: int = LEAST) -> np.ndarray:
    """For each row, the place of the first row that sets similar by their sketches lead to.

    Only rows of the same ``token`` are compared.  They stand together, by rising
    set size ``n``.  Two sets differ in at least as many tokens as their counts do.
    """
    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.abs(sketches[a].astype(np.int16) - sketches[b]).sum(axis=1)
        return (100 + least) * apart <= (100 - least) * (n[a] + n[b])

    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    sizes = np.diff(np.append(starts, len(token)))
    first, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    rows = np.arange(len(token))
    group = np.where(alike(rows, first), first, rows)
    # where rows are unlike the first one, all pairs of similar sizes are compared, those at the same distance at once
    left, step = rows[np.repeat(np.logical_or.reduceat(group != first, starts), sizes)], 1
    while len(left := left[left + step < end[left]]) and len(left := left[least * n[left + step] <= 100 * n[left]]):
        a = left[group[left] != group[left + step]]
        a = a[alike(a, a + step)]
        group = _join(group, a, a + step)
        step += 1
    return group


def _describe(docs: DataFrame, words: int, least: int) -> DataFrame:
    """Per document its set's size, fingerprint and sketch, and the tokens that the order by rarity needs."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.uint64(min(int(RANKED * (100 - least) / 100 * 2 ** 64), 2 ** 64 - 1))
        for batch in batches:
            sizes, prints, sketches, tokens = [], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                prints.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                sketches.append(sketch(own))
                tokens.append(own[:max(int(np.searchsorted(own, below)), int(prefix_size(len(own), least)))].view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32()),
                                             pa.array(np.concatenate(tokens), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(sketches, pa.binary()), lists],
                ["doc_id", "text_key", "n", "print", "sketch", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"doc_id {id_type}, text_key long, n long, print binary, sketch binary, tokens array<long>")


def _candidate_groups(rows: DataFrame, copies: DataFrame, least: int) -> DataFrame:
    """``node`` and ``component`` of the nodes that share a first token by rarity with another node of a similar sketch."""
    tokens = rows.where("n > 0").select("row", "n", F.size("tokens").alias("held"), F.explode("tokens").alias("token"))
    seen = tokens.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1")
    # seen grows with the corpus, so it is never to be sent to every executor, however small it may look
    common = stored(tokens.join(seen.hint("merge"), "token").join(copies, "row", "left_anti"), "common-tokens")
    # a document's lone tokens come first in its order; what they leave of its first tokens is shared
    shared = common.groupBy("row").agg(F.count("*").alias("shared"))
    place = F.row_number().over(Window.partitionBy("row").orderBy("seen", "token"))
    n = F.col("n")
    room = n - F.floor((least * n + 99) / 100) + 1 - (F.col("held") - F.col("shared"))
    first = common.join(shared, "row").where(room > 0).withColumn("place", place).where(F.col("place") <= room)
    first = stored(first.select("row", "token"), "first-tokens")
    # near copies share many tokens: one is enough for each set of rows
    shared = first.groupBy("token").agg(F.min("row").alias("b"), F.count("*").alias("k"), F.bit_xor(F.xxhash64("row")).alias("rows"))
    shared = shared.where("k > 1").groupBy("b", "k", "rows").agg(F.min("token").alias("token")).drop("rows")
    met = stored(first.join(shared.hint("merge"), "token"), "shared-tokens")
    few = (met.where(F.col("k") <= SKETCHED).select("row", "token").join(rows.select("row", "n", "sketch").hint("merge"), "row")
           .repartition("token").sortWithinPartitions("token", "n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            row, token, n = (table.column(c).to_numpy() for c in ("row", "token", "n"))
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
            group = sketch_groups(token, n, sketches, least)
            linked = np.flatnonzero(group != np.arange(len(group)))
            return pa.RecordBatch.from_arrays([pa.array(row[linked]), pa.array(row[group[linked]])], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            token = table.column("token").to_numpy()
            whole = int(np.searchsorted(token, token[-1])) if len(token) else 0  # the last group may go on
            if whole:
                yield links(table.slice(0, whole))
            rest = table.slice(whole)
        if rest:
            yield links(rest)

    many = met.where(F.col("k") > SKETCHED).select(F.col("row").alias("a"), "b")
    return connected_components(few.select("row", "token", "n", "sketch").mapInArrow(compare, "a long, b long").unionByName(many))


def link_similar(docs: DataFrame, words: int = WORDS, least: int = LEAST, block_shingles: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of at least ``least`` hundredths.
    ``component_id`` is the smallest doc_id that links lead to, the own one
    included.  Documents without words are linked with nothing.  Rows with a
    repeated id are documents of their own.  A null id is never the smallest, so a
    group has the null id only if all its documents do.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    rows = stored(_describe(texts, words, least).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    kinds = stored(rows.where("n > 0").groupBy("print").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("k")), "set-kinds")
    copies = rows.join(kinds.where("k > 1"), "print").where("row <> node").select("row")
    groups = _candidate_groups(rows, copies, least)

    members = rows.select(F.col("row").alias("node"), "doc_id", "text_key", "n").join(groups, "node")
    sizes = groups.join(rows.select(F.col("row").alias("node"), "n"), "node").groupBy("component").agg(
        F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    members = stored(members.join(sizes, "component"), "group-members")
    # a group of several blocks meets in all pairs of its blocks
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    key = [texts["text_key"] == members["text_key"], texts["doc_id"].eqNullSafe(members["doc_id"])]
    # members grow with the corpus too
    meeting = (texts.join(members.hint("merge"), key).select("component", "node", "text", "blocks", F.explode(pairs).alias("pair"))
               .repartition("component", "pair").sortWithinPartitions("component", "pair", "node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            first = group_links(sets, least)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([nodes[i] for i in first], pa.int64())],
                                              ["a", "b"])

        current, nodes, sets = None, [], []
        for batch in batches:
            for group, i, j, node, text in zip(*(batch.column(c).to_pylist() for c in ("component", "i", "j", "node")),
                                               batch.column("text")):
                if (group, i, j) != current:
                    if len(nodes) > 1:
                        yield close()
                    current, nodes, sets = (group, i, j), [], []
                if not nodes or nodes[-1] != node:  # a repeated row comes once for each repetition
                    nodes.append(node)
                    sets.append(shingles(text.as_py(), words))
        if len(nodes) > 1:
            yield close()

    links = stored(meeting.select("component", "pair.i", "pair.j", "node", "text").mapInArrow(link, "a long, b long"),
                   "set-links")
    if members.where("blocks > 1").limit(1).count():
        linked = connected_components(links)
    else:
        linked = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = kinds.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("print", "component_id")
    return rows.join(named, "print", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, least: int = LEAST) -> DataFrame:
    """``docs`` without documents that links lead from to one with a smaller doc_id.

    ``words`` and ``least`` are those of ``link_similar``.  Of rows that repeat an id, all stay or go together.
    """
    later = link_similar(docs, words, least).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def link_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_similar(spark.read.parquet(f"{source_dir}/documents.parquet"))
