"""Token ids in directly addressable codes, with random access to any token.

An id is cut into chunks from its lowest bits up.  Level 0 holds the first chunk
of every id; a continuation bitmap marks the ids that go on, and only those have
a chunk in level 1, and so forth.  Each bitmap carries a directory of running
counts, so the place of an id in the next level is one lookup and one short
count.  No block has to be decoded to read a token.  Chunk widths are chosen for
each file from its own ids, by the smallest total size.

File: ``DACT``, header length (u32), JSON header, then the sections that the
header lists, each as offset and length after the header.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.files import read_files, stored, write_files
from meterflow.session import fresh_shared_path, ship_package

MAGIC = b"DACT"
#: Bits of a bitmap for each entry of its rank directory.
RANK_BLOCK = 512
#: Ids that are packed at a time; a multiple of 8, so that slices end on whole bytes.
SLICE = 1 << 20
#: Characters up to which a word is remembered; longer ones, as texts without spaces are made of, rarely come again.
LONGEST_KEPT = 64


def chunk_widths(ids: np.ndarray) -> list[int]:
    """Chunk widths, lowest chunk first, that make ``ids`` smallest."""
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    # reaching[b]: ids that have a bit at b or above, and so need a chunk that starts at b
    reaching = [len(ids)] + [int(np.count_nonzero(ids >> b)) for b in range(1, bits)]
    best: list[tuple[int, list[int]]] = [(0, [])] * (bits + 1)
    for start in range(bits - 1, -1, -1):
        best[start] = min(
            (reaching[start] * (end - start + (end < bits)) + best[end][0], [end - start, *best[end][1]])
            for end in range(start + 1, bits + 1))
    return best[0][1]


def _pack(values: np.ndarray, width: int) -> bytes:
    parts = []
    for at in range(0, len(values), SLICE):
        raw = values[at:at + SLICE].astype(">u4").view(np.uint8).reshape(-1, 4)
        parts.append(np.packbits(np.unpackbits(raw, axis=1)[:, 32 - width:]).tobytes())
    return b"".join(parts)


def _unpack(packed: np.ndarray, count: int, width: int) -> np.ndarray:
    out = np.empty(count, np.uint32)
    for at in range(0, count, SLICE):
        n = min(SLICE, count - at)
        first = at * width // 8
        bits = np.unpackbits(packed[first:first + (n * width + 7) // 8], count=n * width)
        wide = np.zeros((n, 32), np.uint8)
        wide[:, 32 - width:] = bits.reshape(n, width)
        out[at:at + n] = np.packbits(wide, axis=1).view(">u4").ravel()
    return out


def pack_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, order: tuple[int, int]) -> bytes:
    """One file of documents; ``order`` places it among the files of a table."""
    ids = np.asarray(ids, np.uint32)
    sections: list[bytes] = []
    header = {"order": order, "tokens": len(ids), "docs": len(doc_ids), "levels": [],
              "unnamed": [i for i, d in enumerate(doc_ids) if d is None]}
    sections += [np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array(lengths, "<i8").tobytes()]
    widths = chunk_widths(ids)
    for level, width in enumerate(widths):
        header["levels"].append({"width": width, "count": len(ids)})
        sections.append(_pack(ids & ((1 << width) - 1), width))
        rest = ids >> width
        if level + 1 < len(widths):
            goes_on = rest > 0
            bitmap = np.packbits(goes_on)
            blocks = np.add.reduceat(goes_on, range(0, len(ids), RANK_BLOCK), dtype=np.int64) if len(ids) else []
            sections += [bitmap.tobytes(), np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes()]
            ids = rest[goes_on]
    places, at = [], 0
    for section in sections:
        places.append((at, len(section)))
        at += len(section)
    header["sections"] = places
    text = json.dumps(header, separators=(",", ":")).encode()
    return b"".join([MAGIC, struct.pack("<I", len(text)), text, *sections])


class TokenFile:
    """Reader of one file: any token by its place, any document, or all tokens."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a file of directly addressable token codes")
        (size,) = struct.unpack_from("<I", data, 4)
        self.header = json.loads(data[8:8 + size])
        self._data, self._base = data, 8 + size
        parts = iter(range(len(self.header["sections"])))
        self.doc_ids: list[int | None] = self._section(next(parts), "<i8").tolist()
        for i in self.header["unnamed"]:
            self.doc_ids[i] = None
        self.lengths = self._section(next(parts), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self._levels = []
        for k, level in enumerate(self.header["levels"]):
            last = k + 1 == len(self.header["levels"])
            self._levels.append((level["width"], level["count"], self._section(next(parts), np.uint8),
                                 None if last else self._section(next(parts), np.uint8),
                                 None if last else self._section(next(parts), "<u4")))

    def _section(self, k: int, dtype) -> np.ndarray:
        at, size = self.header["sections"][k]
        return np.frombuffer(self._data, dtype, size // np.dtype(dtype).itemsize, self._base + at)

    def token(self, place: int) -> int:
        """The id at ``place``, read from one chunk and one directory entry a level."""
        if not 0 <= place < self.header["tokens"]:
            raise IndexError(place)
        value = shift = 0
        for width, _, chunks, bitmap, ranks in self._levels:
            bit = place * width
            span = int.from_bytes(chunks[bit // 8:(bit + width + 7) // 8].tobytes(), "big")
            value |= (span >> (-(bit + width) % 8) & ((1 << width) - 1)) << shift
            if bitmap is None or not bitmap[place // 8] >> (7 - place % 8) & 1:
                return value
            block = place // RANK_BLOCK
            before = np.unpackbits(bitmap[block * RANK_BLOCK // 8:place // 8 + 1], count=place - block * RANK_BLOCK)
            place, shift = int(ranks[block]) + int(before.sum()), shift + width
        return value

    def tokens(self) -> np.ndarray:
        """All ids, level by level from the last one up."""
        higher = np.zeros(0, np.uint32)
        for width, count, chunks, bitmap, _ in reversed(self._levels):
            ids = _unpack(chunks, count, width)
            if bitmap is not None:
                ids[np.unpackbits(bitmap, count=count).astype(bool)] |= higher << np.uint32(width)
            higher = ids
        return higher


class _Unsplittable(Exception):
    """A text has white space that words can't be cut at."""


class WordEncoder(dict):
    """Byte-level BPE ids of whole texts, remembering words.

    The vocabulary's split pattern never joins the characters on both sides of a
    single space or line end, so such texts are encoded word by word, and each
    word once.  Texts with any other white space go to the tokenizer whole.  A
    key is a word that a space precedes, or a line end and the word after it.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 1_200_000):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._most = most_words
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self._letters_of_bytes = {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}
        self._marks = {mark: self._whole(mark) for mark in ".,\n"}

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, text: str) -> bytes:
        """Ids of letters after at most one space, which the pattern never cuts."""
        letters = text.encode().decode("latin-1").translate(self._letters_of_bytes)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(letters)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        line, core = ("\n", word[1:]) if word[:1] == "\n" else ("", word)
        if core.split() != [core]:
            raise _Unsplittable
        if core[-1] in self._marks and core[:-1].isalpha():
            return self[word[:-1]] + self._marks[core[-1]]  # made from two known parts, so not kept itself
        if not core.isalpha():
            ids = self._whole(line + core if line else " " + core)
        elif line:
            ids = self._marks[line] + self._letters(core)
        else:
            ids = self._letters(" " + core)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        first, *words = text.replace("\n", " \n").split(" ")
        try:
            if first.split() == [first]:
                return self._whole(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            pass
        return self._whole(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2,
                      file_tokens: int = 4_000_000) -> str:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order.

    Null and empty texts have the end id only.  Documents without an id come
    first; repeated ids stand together, in the order of their texts.  A file
    holds whole documents and closes after ``file_tokens`` ids.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(tokenizer_json).encode
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        parts: list[bytes] = []
        size = 0
        end = struct.pack("<I", end_id)

        def close() -> pa.RecordBatch:
            data = pack_file(names, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4"), (part, number))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode_text(text.as_py() or "")
                names.append(name)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= file_tokens:
                    yield close()
                    names, parts, size, number = [], [], 0, number + 1
        if names:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return write_files(ordered.mapInArrow(encode, "file binary"), "file", path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it in the table, and
    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer().to_pybytes())
                ids = file.tokens().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(file.starts[:-1], file.starts[1:])]
                n = len(sums)
                part, number = file.header["order"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in
                     ([part] * n, [number] * n, file.doc_ids, file.starts[:-1], file.lengths, sums)],
                    ["part", "number", "doc_id", "at", "n_tokens", "ids_crc32"])

    # written, as both the sizes of the files and the documents come from it
    rows = stored(read_files(spark, path).select("content").mapInArrow(
        decode, "part long, number long, doc_id long, at long, n_tokens long, ids_crc32 long"), "token-documents")
    # one row a file, so that the running total is over few rows
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(files, ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and describe them from the files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    path = write_token_files(docs, tokenizer_json, fresh_shared_path(spark, "token-codes"))
    return read_token_files(spark, path)
