"""Ranked search for words, with an index whose blocks say how much they can add to a score.

Documents are dealt into shards.  A shard has for each term a list of its
documents and of what the term adds to their scores, in blocks of compressed
entries; the highest value of each block and of the whole list stand beside them.

For a query and a shard, a few documents from the most telling lists give a score
that the best ones must reach.  The lists whose highest values together stay
below it can't make a document good on their own, so only the other ones, the
essential lists, propose documents.  The block maxima of the remaining lists then
show which proposals can still get there, and only blocks that these need are
decompressed.  The best documents of all shards are merged at the end.

All scores are integers, so results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.files import stored
from meterflow.session import ship_package

#: Entries of a block, and terms with repeats after which a shard closes.
BLOCK, SHARD_TERMS = 128, 4_000_000
#: Entries that are packed at a time; whole lists, so a longer list is packed alone.
PACKED_AT_ONCE = 200_000
#: Queries that one task answers from a shard.
QUERIES_AT_ONCE = 1000
#: Rows up to which a table of query terms is sent to every executor.
MOST_SENT = 1_000_000
#: Bytes of a text after lower-casing A-Z, with everything but letters, digits and non-ASCII characters blank.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
POSTINGS = ("shard long, term string, n_docs long, top long, ends array<int>, tops array<int>, blocks array<binary>, "
            "doc_ids array<long>")


def text_terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order; null has none."""
    return (text or "").encode().translate(PLAIN).split()


def _small_codes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of each value, seven bits to a byte with the lowest first, as rows of five, and how many of them it takes."""
    digits = values[:, None] >> np.arange(0, 35, 7) & 127
    size = 1 + (values[:, None] >= 1 << np.arange(7, 35, 7)).sum(axis=1)
    digits += 128 * (np.arange(5) < size[:, None] - 1)
    return digits.astype(np.uint8), size


def pack_lists(terms: np.ndarray, docs: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Compressed lists of entries (term, document, value) that are sorted by term and document.

    A block holds the gaps between its documents, then its values in three bytes each.
    """
    count = len(terms)
    opens = np.ones(count, bool)
    opens[1:] = terms[1:] != terms[:-1]
    first = np.flatnonzero(opens)
    place = np.arange(count) - np.repeat(first, np.diff(np.append(first, count)))
    begins = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(np.append(begins, count))
    gaps = np.where(opens, docs, docs - np.append(0, docs[:-1]) - 1)
    codes, lengths = _small_codes(gaps)
    parts = np.zeros((count, 8), np.uint8)
    used = np.zeros((count, 8), bool)
    parts[:, :5], used[:, :5] = codes, np.arange(5) < lengths[:, None]
    parts[:, 5:], used[:, 5:] = values[:, None] >> np.array([0, 8, 16]) & 255, True
    # within a block, all gaps come before all values
    block = np.repeat(np.arange(len(begins)), sizes)
    order = np.argsort(np.concatenate([2 * block, 2 * block + 1]), kind="stable")
    pieces = np.zeros((2 * count, 5), np.uint8)
    taken = np.zeros((2 * count, 5), bool)
    pieces[:count], taken[:count] = parts[:, :5], used[:, :5]
    pieces[count:, :3], taken[count:, :3] = parts[:, 5:], True
    data = pieces[order][taken[order]]
    ends = np.cumsum(np.add.reduceat(lengths + 3, begins))
    blocks = pa.Array.from_buffers(pa.binary(), len(begins), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
    of_list = pa.array(np.append(np.searchsorted(begins, first), len(begins)).astype(np.int32))
    lists = lambda items: pa.ListArray.from_arrays(of_list, items)
    return {"term": terms[first], "n_docs": np.diff(np.append(first, count)), "top": np.maximum.reduceat(values, first),
            "ends": lists(pa.array(docs[begins + sizes - 1].astype(np.int32))),
            "tops": lists(pa.array(np.maximum.reduceat(values, begins).astype(np.int32))), "blocks": lists(blocks)}


@dataclass
class TermList:
    """One term's documents in a shard; blocks are decompressed when they are first needed."""

    n_docs: int
    top: int
    ends: np.ndarray
    tops: np.ndarray
    blocks: pa.Array

    def __post_init__(self) -> None:
        self._read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and values of block ``k``."""
        if k not in self._read:
            data = np.frombuffer(self.blocks[k].as_buffer(), np.uint8)
            values = data[-3 * min(BLOCK, self.n_docs - k * BLOCK):]
            codes = data[:len(data) - len(values)].astype(np.int64)
            starts = np.flatnonzero(np.append(True, codes[:-1] < 128))
            shift = 7 * (np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes)))))
            gaps = np.add.reduceat((codes & 127) << shift, starts)
            before = self.ends[k - 1] if k else -1
            self._read[k] = before + np.cumsum(gaps + 1), values.reshape(-1, 3) @ np.array([1, 256, 65536])
        return self._read[k]

    @cached_property
    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents and values."""
        docs, values = zip(*[self.block(k) for k in range(len(self.ends))])
        return np.concatenate(docs), np.concatenate(values)

    def values(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Values of ``docs`` (ascending), which can only be in ``blocks``; 0 where the term is missing."""
        out = np.zeros(len(docs), np.int64)
        edges = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])).tolist() + [len(docs)]
        for a, b in zip(edges[:-1], edges[1:]):
            if blocks[a] < len(self.ends):
                held, values = self.block(int(blocks[a]))
                at = np.minimum(np.searchsorted(held, docs[a:b]), len(held) - 1)
                out[a:b] = np.where(held[at] == docs[a:b], values[at], 0)
        return out


def best_documents(lists: list[tuple[int, TermList]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` documents with the highest sum of weight * value over ``lists``, and their scores.

    Equal scores go by ascending number; documents with score 0 are left out.
    """
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: x[0] * x[1].top)
    if not lists:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bounded(docs: np.ndarray, scores: np.ndarray, rest: list[tuple[int, TermList]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Full scores of those ``docs`` that can reach ``least`` with the ``rest`` of the lists."""
        places = [np.searchsorted(x.ends, docs) for _, x in rest]
        caps = [w * np.append(x.tops, 0)[at] for (w, x), at in zip(rest, places)]
        scores = scores + sum(caps)
        alive = np.flatnonzero(scores >= least)
        for (weight, x), at, cap in reversed(list(zip(rest, places, caps))):
            scores[alive] += weight * x.values(docs[alive], at[alive]) - cap[alive]
            alive = alive[scores[alive] >= least]
        return docs[alive], scores[alive]

    def ranked(docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((docs, -scores))[:most]
        return docs[order], scores[order]

    # a first guess: documents of the most telling lists
    seeds = np.zeros(0, np.int64)
    for weight, x in reversed(lists):
        docs, values = x.entries if x.n_docs <= BLOCK else x.block(int(np.argmax(x.tops)))
        seeds = np.union1d(seeds, docs[np.argsort(-values, kind="stable")[:most]])
        if len(seeds) >= 2 * most:
            break
    _, scores = ranked(*bounded(seeds, np.zeros(len(seeds), np.int64), lists, 0))
    least = max(1, int(scores[-1])) if len(scores) == most else 1
    bounds = np.cumsum([w * x.top for w, x in lists])
    essential = int(np.searchsorted(bounds, least))  # lists before it stay below the score to reach, all together
    found = [(w, *x.entries) for w, x in lists[essential:]]
    total = np.zeros(max(int(docs[-1]) for _, docs, _ in found) + 1 if found else 0, np.int64)
    for weight, docs, values in found:
        total[docs] += weight * values
    docs = np.flatnonzero(total)
    return ranked(*bounded(docs, total[docs], lists[:essential], least))


@dataclass
class Index:
    """Lists of all shards, and the number of documents that have a term."""

    postings: DataFrame
    documents: int


def build_index(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> Index:
    """Index of ``docs`` (doc_id, text) in the shared folder.  Texts without terms are never found."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text_terms(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array([sum(s > 0 for s in sizes)]), pa.array([sum(sizes)])], ["docs", "terms"])

    size = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    documents, terms = size[0] or 0, size[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        sizes: list[int] = []
        chunks: list[pa.Array] = []
        words: list[bytes] = []

        def close() -> Iterator[pa.RecordBatch]:
            shard = (part << 32) + number
            order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids))
            every = pa.chunked_array([*chunks, pa.array(words, pa.binary()).dictionary_encode()]).unify_dictionaries()
            code = np.concatenate([c.indices.to_numpy() for c in every.chunks]).astype(np.int64)
            lengths = np.array(sizes, np.int64)
            entries, times = np.unique(code * len(ids) + np.repeat(rank, lengths), return_counts=True)
            spread = 25 + 75 * lengths[order] * documents // max(terms, 1)
            names = every.chunks[0].dictionary.cast(pa.string())
            starts = np.searchsorted(entries, entries[::PACKED_AT_ONCE] // len(ids) * len(ids))
            for first, last in zip(starts, [*starts[1:], len(entries)]):
                if first == last:
                    continue
                (term, doc), n = np.divmod(entries[first:last], len(ids)), times[first:last]
                lists = pack_lists(term, doc, 1_000_000_000 * n // (1000 * n + 8 * spread[doc]))
                own = names.take(pa.array(lists.pop("term")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(own)), own, *[x if isinstance(x, pa.Array) else pa.array(x) for x in lists.values()],
                     pa.nulls(len(own), pa.list_(pa.int64()))], ["shard", "term", *lists, "doc_ids"])
            numbers = pa.array([[ids[i] for i in order]], pa.list_(pa.int64()))
            nothing = [pa.nulls(1, t) for t in (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([pa.array([shard]), *nothing, numbers],
                                             ["shard", "term", "n_docs", "top", "ends", "tops", "blocks", "doc_ids"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = text_terms(text.as_py())
                ids.append(doc_id)
                sizes.append(len(found))
                words += found
                held += len(found)
                if len(words) >= 200_000:
                    chunks.append(pa.array(words, pa.binary()).dictionary_encode())
                    words = []
                if held >= shard_terms:
                    yield from close()
                    ids, sizes, chunks, words, held, number = [], [], [], [], 0, number + 1
        if ids:
            yield from close()

    return Index(stored(docs.mapInArrow(index, POSTINGS), "search-index"), documents)


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and how often the item has it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, t.decode()) for i, text in zip(batch.column("item_id"), batch.column("text")) for t in text_terms(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i, _ in rows], batch.schema.field("item_id").type),
                                              pa.array([t for _, t in rows], pa.string())], ["item_id", "term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    texts = queries.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("string").alias("text")).distinct()
    return texts.mapInArrow(split, f"item_id {kind}, term string").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def search(index: Index, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each of ``queries`` (item_id, text): item_id, rank, doc_id and score.

    Equal scores go by ascending doc_id, missing ids last.  Rows that repeat an
    item count once, and different texts of one item_id are one query.  Queries
    without an id or without known terms have no rows.
    """
    ship_package(queries.sparkSession)
    terms = stored(_query_terms(queries), "query-terms")
    lists = index.postings.where("term IS NOT NULL")
    sent = lambda rows: F.broadcast(rows) if rows.limit(MOST_SENT + 1).count() <= MOST_SENT else rows
    known = (lists.select("term", "n_docs").join(sent(terms.select("term").distinct()), "term")
             .groupBy("term").agg(F.sum("n_docs").alias("df")))
    n = index.documents
    weight = F.floor(1000 * F.log((2 * n + 2) / (2 * F.col("df") + 1)))
    several = F.ceil(terms.select("item_id").distinct().count() / F.lit(QUERIES_AT_ONCE))
    asked = (terms.join(known, "term").withColumn("part", F.pmod(F.xxhash64("item_id"), several))
             .groupBy("term", "part").agg(F.collect_list(F.struct("item_id", (weight * F.col("times")).alias("weight"))).alias("items")))
    kind = queries.schema["item_id"].dataType.simpleString()

    def answer(table: pa.Table) -> pa.Table:
        wanted: dict[object, list[tuple[int, TermList]]] = defaultdict(list)
        table = table.combine_chunks()
        columns = {name: table.column(name) for name in table.column_names}
        for i in range(table.num_rows):
            row = {name: column[i] for name, column in columns.items()}
            found = TermList(row["n_docs"].as_py(), row["top"].as_py(), row["ends"].values.to_numpy(), row["tops"].values.to_numpy().astype(np.int64),
                             row["blocks"].values)
            for item in row["items"].as_py():
                wanted[item["item_id"]].append((item["weight"], found))
        results = [(item, *best_documents(lists, most)) for item, lists in wanted.items()]
        sizes = [len(docs) for _, docs, _ in results]
        items = pa.array([item for item, _, _ in results], columns["items"].type.value_type.field("item_id").type)
        join = lambda k: np.concatenate([r[k] for r in results]).astype(np.int64)
        return pa.table({"shard": pa.array([columns["shard"][0].as_py()] * sum(sizes), pa.int64()),
                         "item_id": items.take(pa.array(np.repeat(np.arange(len(results)), sizes))),
                         "number": join(1), "score": join(2)})

    found = (lists.join(sent(asked), "term").groupBy("shard", "part")
             .applyInArrow(answer, f"shard long, item_id {kind}, number long, score long"))
    shards = index.postings.where("term IS NULL").select("shard", "doc_ids")
    named = found.join(shards, "shard").select("item_id", F.get("doc_ids", F.col("number").cast("int")).alias("doc_id"), "score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = build_index(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
