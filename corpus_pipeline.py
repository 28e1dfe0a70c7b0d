"""From raw documents to token ids: the stages that a training corpus passes.

Each stage takes what the one before it kept and is written before the next one
starts, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.contamination import drop_contaminated
from meterflow.llm.disclosure import sanitise
from meterflow.llm.files import stored
from meterflow.llm.jaccard_orders import keep_one_of_each
from meterflow.llm.piece_viterbi import encode_pieces, load_model
from meterflow.llm.weak_toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not rejected as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Near copies share at least 0.8 of their 5-word shingles, so lightly edited and
    extended copies go too.
    """
    return keep_one_of_each(docs, words=5, least=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and words that disclose it replaced."""
    return sanitise(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with the model in the folder TOKENIZER_DIR."""
    return encode_pieces(docs, load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), keep=["doc_id"])


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus-" + name.replace(" ", "-"))
    return docs
