"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton of all pieces reads a text once.  At each character it follows its
output links through every piece that ends there, and each of them may improve
the best score up to that character.  Pieces never hold white space after other
characters, so the best path of a text is made of the best paths of its words,
and a worker solves each word once.

Scores are the model's own for unigram models, where the result equals the
SentencePiece library's.  Pieces of a merge-based model carry their rank only;
it becomes a log probability by Zipf's law, which makes the same search usable.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from meterflow.session import ship_package

SPACE = "▁"
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
#: Shift of the ranks in Zipf's law.
RANK_SHIFT = 2.7
#: Characters up to which a word is remembered; longer ones, as texts without spaces are made of, rarely come again.
LONGEST_KEPT = 64


@dataclass(frozen=True)
class PieceModel:
    """What the search needs of a model file."""

    pieces: dict[str, tuple[int, float]]  # text of a usable piece -> id, score
    texts: list[bytes]  # by id, what the piece stands for
    byte_ids: list[int]  # ids of the 256 byte pieces, or none
    unknown_id: int
    dummy_prefix: bool


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model file without text normalisation rules."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    return model_of(model)


def model_of(model) -> PieceModel:
    """The search model of a parsed ``ModelProto``."""
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("models that rewrite texts before encoding are not supported")
    kinds = type(model.pieces[0])
    unigram = model.trainer_spec.model_type == 1
    size = len(model.pieces)
    total = sum(1 / (r + RANK_SHIFT) for r in range(size))
    pieces, texts, byte_ids, unknown = {}, [], [], 0
    for i, piece in enumerate(model.pieces):
        text = piece.piece.replace(SPACE, " ").encode()
        if piece.type == kinds.BYTE:
            byte_ids.append(i)
            text = bytes([int(piece.piece[3:5], 16)])
        elif piece.type == kinds.UNKNOWN:
            unknown, text = i, " ⁇ ".encode()
        elif piece.type == kinds.CONTROL:
            text = b""
        elif piece.type == kinds.NORMAL:
            rank = min(max(-piece.score, 0.0), size)
            pieces[piece.piece] = (i, piece.score if unigram else -math.log((rank + RANK_SHIFT) * total))
        texts.append(text)
    if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in pieces):
        raise ValueError("pieces that reach over white space are not supported")
    return PieceModel(pieces, texts, byte_ids, unknown, model.normalizer_spec.add_dummy_prefix)


class PieceEncoder(dict):
    """Encoder and decoder of whole texts; as a dict, the solved words and their ids."""

    def __init__(self, model: PieceModel, most_words: int = 500_000):
        import ahocorasick

        super().__init__({"": b""})
        self.model, self._most = model, most_words
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for text, (i, score) in model.pieces.items():
            self._automaton.add_word(text, (len(text), score, i))
        self._automaton.make_automaton()
        self._unknown = min((s for _, s in model.pieces.values()), default=0.0) - UNKNOWN_PENALTY

    def _outside(self, char: str) -> list[int]:
        ids = self.model.byte_ids
        return [ids[b] for b in char.encode()] if ids else [self.model.unknown_id]

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces with the highest sum of scores; on a tie, the longer last piece."""
        size = len(text)
        best, came = [0.0] + [-math.inf] * size, [(0, -1)] * (size + 1)
        reached = 0  # characters whose best score is settled

        def settle(upto: int) -> int:
            for k in range(reached, upto):
                if not single[k] and best[k] + self._unknown > best[k + 1]:
                    best[k + 1], came[k + 1] = best[k] + self._unknown, (k, -1)
            return upto

        single = bytearray(size)
        for last, (length, score, piece) in self._automaton.iter(text):
            if last > reached:
                reached = settle(last)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1], came[last + 1] = best[start] + score, (start, piece)
            if length == 1:
                single[last] = 1
        settle(size)
        ids, at = [], size
        while at:
            start, piece = came[at]
            ids += reversed(self._outside(text[start:at])) if piece < 0 else [piece]
            at = start
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.best_path(word)).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        marked = (SPACE if self.model.dummy_prefix else "") + text.replace(" ", SPACE)
        if SPACE * 2 in marked:
            words = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", marked)
        else:  # a plain space now only marks where words are cut
            words = marked.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
        if not self.model.byte_ids:  # neighbouring unknown characters are one unknown piece
            unknown = ids == self.model.unknown_id
            ids = ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``."""
        text = b"".join(map(self.model.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


_latest: list[PieceEncoder] = []


def _encoder(model: PieceModel) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share, as long as they use one model."""
    if not _latest or _latest[0].model is not model:
        _latest[:] = [PieceEncoder(model)]
    return _latest[0]


def encode_pieces(docs: DataFrame, model: PieceModel, keep: list[str] | None = None,
                  text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` to the columns ``keep`` (default: all).

    ``round_trip`` tells whether decoding gives the text back, which fails only for
    texts with U+2581, the mark that stands for a space.  Null counts as empty:
    no ids.  Input columns of these three names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # as large as the vocabulary file
    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()),
             StructField("round_trip", BooleanType())]
    names = [c for c in (keep or docs.columns) if c not in {f.name for f in added}]
    source = docs.select(*names, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"))
    schema = StructType([f for f in source.schema if f.name != "__text"] + added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids, same = [], []
                for value in batch.column(len(names)):
                    value = value.as_py()
                    ids.append(encoder.encode(value))
                    same.append(encoder.decode(ids[-1]) == value)
                sizes = [len(x) for x in ids]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                                 pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], lists, pa.array(sizes, pa.int64()), pa.array(same)], schema.names)

    return source.mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document's whole text."""
    model = load_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), model, keep=["doc_id"])
