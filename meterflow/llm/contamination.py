"""Benchmark passages in documents, found by their rarest shingles.

An item leaks where 13 of its words in a row stand in a document.  Such a window
can only occur where all its shingles of three words do, so one of them is
enough to find it: the one that the corpus has least.  The steps are

1. count the items' shingles in all documents and give each window its rarest one;
   windows with a shingle that no document has are done,
2. keep from each document the places of these shingles with the words around,
3. join them with the windows, line each window up by the shingle's place in it,
   and compare word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.binding import let
from meterflow.llm.files import stored

#: Words of a window and of a shingle.
WINDOW, SHINGLE = 13, 3
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shingles looked for in one pass over the documents; more need further passes.
KEYS_PER_PASS = 20_000
#: Rows up to which a table of benchmark shingles is sent to every executor.
MOST_SENT = 2_000_000


def item_words(text: Column) -> Column:
    """Words of letters and digits, A-Z in lower case; null has none."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BREAKS), "")


def _keys(words: Column, width: int) -> Column:
    """Hash of the ``width`` words from each place on; the last places have too few and get one that is not used."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))


def _windows(items: DataFrame) -> DataFrame:
    """item_id and words of every window, with the width of its shingles."""
    words = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), item_words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window")).withColumn(
        "width", F.least(F.size("window"), F.lit(SHINGLE)))


def _sendable(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcasting if they are few enough, else as they are."""
    return F.broadcast(rows) if rows.limit(MOST_SENT + 1).count() <= MOST_SENT else rows


def _rarest(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """``windows`` with the key of their rarest shingle and its place, without those that can't occur."""
    own = windows.where(F.col("width") == width).select("item_id", "window", F.slice(
        _keys(F.col("window"), width), F.lit(1), F.size("window") - width + 1).alias("keys"))
    keys = own.select(F.explode("keys").alias("key")).distinct()
    counts = (docs.select(F.explode(let(item_words(F.col("text")), lambda w: _keys(w, width))).alias("key"))
              .join(_sendable(stored(keys, "item-shingles")), "key").groupBy("key").agg(F.count("*").alias("n")))
    places = own.select("item_id", "window", F.posexplode("keys").alias("place", "key"))
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")
    return places.join(counts, "key", "left").groupBy("item_id", "window").agg(F.min(order).alias("rarest")).where(
        "rarest.n > 0").select("item_id", "window", "rarest.key", "rarest.place")


def _places(words: Column, keys: list[int], width: int) -> Column:
    """Places of ``keys`` in a document, each with the words that a window around it can have."""
    hits = F.filter(F.transform(_keys(words, width), lambda k, i: F.when(k.isin(keys), i)), lambda i: i.isNotNull())

    def around(i: Column) -> Column:
        first = F.greatest(i - WINDOW + 1, F.lit(0))
        return F.struct(i.alias("at"), first.alias("first"), F.get(_keys(F.slice(words, i + 1, F.lit(width)), width), F.lit(0)).alias("key"),
                        F.slice(words, first + 1, F.lit(2 * WINDOW)).alias("near"))

    return F.transform(hits, around)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark content of every row of ``docs`` (doc_id, text), given ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurring window), n_items
    and items_sha256 (items with such windows), and contaminated: at least one
    word in twenty is hit.  Items of fewer than 13 words are one window; items
    without words or id are never found.  Null and empty texts have no words.
    """
    windows = stored(_windows(items), "item-windows")
    texts = docs.select("doc_id", "text")
    widths = [r["width"] for r in windows.select("width").distinct().orderBy("width").collect()]
    hits, facts = None, None
    for width in widths or [SHINGLE]:
        rarest = stored(_rarest(texts, windows, width), "rarest-shingles")
        keys = [r["key"] for r in rarest.select("key").distinct().orderBy("key").collect()]  # of the benchmark alone
        for at in range(0, max(len(keys), 1), KEYS_PER_PASS):
            some = keys[at:at + KEYS_PER_PASS] or [0]
            seen = let(item_words(F.col("text")), lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), _places(w, some, width).alias("places")))
            part = stored(texts.select("doc_id", F.xxhash64("text").alias("text_key"), seen.alias("s")).select(
                "doc_id", "text_key", "s.*"), "item-places")
            facts = facts if facts is not None else part
            start = F.col("at") - F.col("place")
            found = (part.select("doc_id", "text_key", F.explode("places").alias("p")).select("doc_id", "text_key", "p.*")
                     .join(_sendable(rarest), "key").where(start >= 0)
                     .where(F.slice("near", start - F.col("first") + 1, F.size("window")) == F.col("window"))
                     .select("doc_id", "text_key", "item_id", start.alias("start"), (start + F.size("window")).alias("end")))
            hits = found if hits is None else hits.unionByName(found)

    def grow(done: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], done["upto"]), F.lit(0))
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), (done["n"] + more).alias("n"))

    covered = F.aggregate(F.sort_array("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), grow, lambda d: d["n"])
    # all windows of one document are as many as its words at most
    hits = hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                                                  F.collect_set("item_id").alias("items")).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.cast("long").alias("n_hit"), "items")
    joined = facts.select("doc_id", "text_key", "n_words").join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that ``find_items`` calls contaminated; of rows that repeat an id all go."""
    found = find_items(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def find_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark content of every document."""
    return find_items(spark.read.parquet(f"{source_dir}/documents.parquet"),
                      spark.read.parquet(f"{source_dir}/benchmark.parquet"))
