"""Text quality as likeness to trusted texts rather than to the raw corpus.

Single words and pairs of neighbouring words are hashed into a fixed number of
buckets.  Two multinomials over the buckets are counted: one from documents that
are labelled good, one from all documents.  A document's score is its mean log
ratio of the two, so long and short texts compare, and one threshold decides
about every document.  Nothing is drawn at random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.binding import let

SPACES = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 14
#: Share of the raw multinomial that is mixed into the trusted one, so no word rules a text out alone.
MIXED = 0.02
#: Documents with a lower score are not kept.
LEAST_SCORE = -0.1


def text_words(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACES), "")


def buckets(words: Column) -> Column:
    """Bucket of each word and of each word with the one after it."""
    single = F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))
    double = F.transform(words, lambda w, i: F.pmod(F.hash(w, F.get(words, i + 1), F.lit(2)), F.lit(BUCKETS)))
    return F.concat(single, F.slice(double, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def repeated_words(words: Column) -> Column:
    """Number of words in windows of three that stand in the text more than once."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(places: Column) -> Column:
        own = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda a, x: a + x)

    def places(ordered: Column) -> Column:
        same = lambda s, k: F.coalesce(F.get(ordered, k)["w"] == s["w"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["i"]))

    def count(all_windows: Column) -> Column:
        ordered = F.sort_array(F.transform(all_windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(all_windows)) == F.size(all_windows), 0).otherwise(
            let(let(ordered, places), covered))

    return let(windows, count)


def count_buckets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``bucket``, its number in all texts (``raw``) and in those labelled good (``good``)."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().withColumn("good", F.lit(1))
    # labels grow with the corpus, so they are never to be sent to every executor, however small they may look
    return (docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
            .select("good", F.explode(let(text_words(F.col("text")), buckets)).alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("good")))


def learn_weights(docs: DataFrame, labels: DataFrame) -> list[float] | None:
    """Log ratio of each bucket's share in trusted texts to its share in all texts."""
    counts = count_buckets(docs, labels).collect()  # a row a bucket
    trusted, raw = sum(r["good"] for r in counts), sum(r["raw"] for r in counts)
    if not trusted:
        return None
    weights = [0.0] * BUCKETS  # for buckets that no text has
    for r in counts:
        weights[r["bucket"]] = math.log((1 - MIXED) * r["good"] / trusted * raw / r["raw"] + MIXED)
    return weights


def rate_quality(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Word statistics and the verdict for each row of ``docs`` (doc_id, text), given ``labels`` (doc_id, quality).

    ``base_failed`` marks texts of fewer than 50 words and those that mostly repeat
    themselves; ``kept`` the others whose ``score`` reaches ``least_score``.  All
    documents of quality 1 make the trusted multinomial; the other one counts all
    documents.  Null and empty texts have no words and score 0.
    Without trusted documents every score is 0.
    """
    weights = learn_weights(docs, labels)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def score(words: Column) -> Column:
        if weights is None:
            return F.lit(0.0)
        table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
        total = F.aggregate(buckets(words), F.lit(0.0), lambda a, b: a + F.get(table, b))
        return F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(0.0)

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    facts = let(text_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"), score(w).alias("score")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select(
        "doc_id", facts.alias("f"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")).select(
        "doc_id", "f.n_words", "f.word_chars", "n_symbols", "n_dup_lines", "f.n_repeat_words", "f.score").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("score") >= least_score)).alias("kept"), "score")


def rate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return rate_quality(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        spark.read.parquet(f"{source_dir}/labels.parquet"))
