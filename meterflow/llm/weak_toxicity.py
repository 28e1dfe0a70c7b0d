"""Toxicity scores from many weak voters.

1. A bounded sample of labelled documents yields lexicon entries: words and word
   beginnings that stand in toxic documents far more often than chance allows.
2. One pass over all texts notes which entries and patterns each document has.
   Entries are dealt into lexicons; each lexicon and each pattern is a voter.
3. A generative model of the votes of all documents estimates, by expectation
   maximisation, how often each voter is right and how voters of one class move
   together; voters that repeat each other share their weight.  It gives every
   document a probability of being toxic.
4. A linear classifier on the single entries and patterns learns these
   probabilities and scores all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import checkpointed, ship_package

#: Lengths of the word beginnings that can be entries, beside whole words.
STEMS = (4, 5)
#: Log-likelihood gain over chance that makes an entry.
LEAST_GAIN = 14.0
#: Share of an entry's documents that have to be toxic.
LEAST_SHARE = 0.7
#: Penalty on the classifier's squared weights, against the mean loss of a document.
RIDGE = 1e-5
PATTERNS = {
    "shouting": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){5}"),
    "exclaiming": re.compile(r"!{3,}"),
    "insult_address": re.compile(r"\b(?:you|your)\s+(?:are\s+)?(?:an?\s+)?\w+!", re.I),
}


def word_entries(word: str) -> list[str]:
    """The entries that a word of a text can match: itself and its beginnings, in lower case."""
    core = re.sub(r"^\W+|\W+$", "", word.lower())
    return [core, *(core[:n] + "*" for n in STEMS if len(core) > n)] if core else []


class EntryFinder(dict):
    """Words seen so far, and the numbers of the entries that they match."""

    def __init__(self, entries: list[str], most_words: int = 500_000):
        super().__init__()
        self._numbers, self._most = {e: i for i, e in enumerate(entries)}, most_words

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self._most:
            self.clear()
        found = self[word] = tuple(self._numbers[e] for e in word_entries(word) if e in self._numbers)
        return found

    def of(self, text: str) -> list[int]:
        """Numbers of the entries in ``text``, then of its patterns."""
        found = set().union(*map(self.__getitem__, set(text.split())))
        found.update(len(self._numbers) + k for k, p in enumerate(PATTERNS.values()) if p.search(text))
        return sorted(found)


def learn_entries(sample: DataFrame, most_entries: int) -> list[str]:
    """Entries of toxic documents in ``sample`` (text, toxic), the most telling ones first."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found = list({e for w in set((text.as_py() or "").split()) for e in word_entries(w)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())],
                                                 ["entry", "toxic"])

    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return []
    n, k = F.col("n"), F.col("k")
    share, chance = k / n, bad / total
    gain = 2 * (k * F.log(share / chance) + F.when(n > k, (n - k) * F.log((1 - share) / (1 - chance))).otherwise(0))
    counts = sample.mapInArrow(entries, "entry string, toxic int").groupBy("entry").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k"))
    best = (counts.where((k > 0) & (share >= LEAST_SHARE)).withColumn("gain", gain)
            .where(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), "entry").limit(most_entries))
    return [r["entry"] for r in best.collect()]


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each row of ``votes`` (0 or 1), which ``counts`` documents share.

    A voter is described by how often it speaks up in either class.  Its weight is
    divided by its summed correlation with all voters within the classes.
    """
    weights = counts / counts.sum()
    toxic = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        share = np.clip(weights @ toxic, 1e-4, 0.5)
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for own in (weights * toxic, weights * (1 - toxic)):
            rate = (own @ votes + 1e-3 * weights @ votes + 1e-6) / (own.sum() + 1e-3 + 2e-6)
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
            centred = votes - rates[-1]
            spread += centred.T @ (centred * own[:, None])
        size = np.sqrt(np.diag(spread)) + 1e-12
        together = np.clip(np.abs(spread / np.outer(size, size)), 0, 1)
        np.fill_diagonal(together, 1)
        say = 1 / np.where(together > 0.1, together, 0).sum(axis=1)
        spoke, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.log(prior / (1 - prior)) + (votes * spoke + (1 - votes) * silent) @ say
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - toxic).max() < 1e-6:
            break
        toxic = new
    return toxic


def fit_linear(kinds: DataFrame, size: int) -> np.ndarray:
    """Logistic weights of ``size`` features, the constant last, that learn probabilities.

    ``kinds`` has a row for all documents with the same features: their numbers
    ``found``, how many there are (``n``), and their probability ``target``.
    """
    names = CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], "names", "features")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("target")).alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("target"))).alias("weight"))))
    rows = kinds.select(F.col("found").cast("array<string>").alias("names"), sides.alias("s")).select("names", "s.*")
    model = LogisticRegression(weightCol="weight", regParam=RIDGE, standardization=False, maxIter=50).fit(
        names.transform(rows).where("weight > 0"))
    return np.append(model.coefficients.toArray(), model.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000, most_entries: int = 300,
                   lexicons: int = 10) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``docs``.

    Labels (doc_id, toxic) are learned only where crc32 of the id's text leaves a
    remainder other than 0 by 5; ``held_out`` marks the rest, ids that are null
    among them.  At most ``most_labelled`` documents of each label are used, and
    the ``most_entries`` most telling entries are kept.  The label model and the
    classifier learn from all documents.  Null and empty texts have no entries and
    get the classifier's constant.  Without labels of both kinds all scores are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    picked = known.where("toxic = 1").orderBy(order, "doc_id").limit(most_labelled).unionAll(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(most_labelled))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = checkpointed(texts.join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    entries = learn_entries(sample, most_entries)
    names = len(entries) + len(PATTERNS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = EntryFinder(entries)
        for batch in batches:
            found = [finder.of(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32()))],
                                             ["doc_id", "found"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = checkpointed(texts.mapInArrow(find, f"doc_id {id_type}, found array<int>"))
    result = found.withColumn("held_out", held_out)
    if not entries:
        return result.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    # documents with equal votes are one row, so at most 2 ** voters rows leave the executors
    voter = [i % lexicons for i in range(len(entries))] + [lexicons + k for k in range(len(PATTERNS))]
    bits = F.array(*[F.lit(1 << v) for v in voter])
    mask = F.aggregate("found", F.lit(0), lambda m, i: m.bitwiseOR(F.get(bits, i)))
    kinds = found.groupBy(mask.alias("mask")).count().toPandas()
    votes = (kinds["mask"].to_numpy()[:, None] >> np.arange(lexicons + len(PATTERNS)) & 1).astype(float)
    bad, total = sample.agg(F.sum("toxic"), F.count("*")).first()
    prior = known.agg(F.avg("toxic")).first()[0] if total else 0.1
    kinds["target"] = fit_label_model(votes, kinds["count"].to_numpy(float), min(max(prior, 1e-3), 0.5))
    targets = F.broadcast(spark.createDataFrame(kinds[["mask", "target"]]))
    equal = found.groupBy("found").agg(F.count("*").alias("n")).withColumn("mask", mask)
    weights = fit_linear(checkpointed(equal.join(targets, "mask").select("found", "n", "target")), names)
    table = F.array(*[F.lit(float(w)) for w in weights])
    odds = F.aggregate("found", F.lit(float(weights[-1])), lambda s, i: s + F.get(table, i))
    return (result.withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``score_toxicity`` does not reject, with their columns."""
    rejected = score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the label table."""
    return score_toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/labels.parquet"))
