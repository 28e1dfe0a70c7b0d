"""Conversations rebuilt from messages that quote each other.

A quoted line starts with one ``>`` for each level.  Lines of one level that
stand together are a passage.  Passages are compared by a hash of their words in
lower case, so new line breaks, quote marks and spacing don't matter.  What a
message quotes at the first level is what its author answered.

Many messages may hold the same passage.  What a reply quotes around it tells them
apart: passages are looked up alone, with the next one, and with all that one or
more levels hold.  Each of these finds only the latest earlier message, so a common
passage never makes all pairs, and the messages found are then compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.binding import let
from meterflow.llm.files import stored
from meterflow.session import checkpointed, ship_package

QUOTE = re.compile(r"(?:[ \t]*>)+[ \t]?")
#: The line before a quotation that names its author, as mail programs write it.
INTRODUCTION = re.compile(r"^[^\n>]{0,200}\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*$", re.I)


def passages(text: str) -> list[tuple[int, str]]:
    """Level and text of the passages of a message, in order; level 0 is the author's own.

    Blank lines end a passage, and lines that only introduce a quotation are left out.
    """
    found: list[tuple[int, list[str]]] = []
    lines = text.splitlines()
    fresh = True
    for i, line in enumerate(lines):
        mark = QUOTE.match(line)
        level, rest = (mark[0].count(">"), line[mark.end():]) if mark else (0, line)
        if not rest.strip():
            fresh = True
            continue
        if INTRODUCTION.match(rest) and any(QUOTE.match(x) for x in lines[i + 1:i + 3]):
            continue
        if fresh or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(rest)
        fresh = False
    return [(level, "\n".join(own)) for level, own in found]


def passage_key(text: str) -> bytes:
    """Hash of a passage's words."""
    return blake2b(" ".join(text.lower().split()).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def context_keys(parts: list[tuple[int, bytes]]) -> set[tuple[int, int]]:
    """Base level and hash of the combinations of ``parts`` (level, key) by which messages are looked up.

    Levels count from the base, so a message's own combinations, of base 0, equal
    those that its answers quote at base 1 and answers to these at base 2.
    """
    def combined(base: int, own: list[tuple[int, bytes]]) -> tuple[int, int]:
        mixed = blake2b(b"".join(b"%d:" % (level - base) + key for level, key in own), digest_size=8)
        return base, int.from_bytes(mixed.digest(), "little", signed=True)

    found = {combined(level, [(level, key)]) for level, key in parts}
    found |= {combined(min(a[0], b[0]), [a, b]) for a, b in zip(parts, parts[1:])}
    levels: dict[int, list[tuple[int, bytes]]] = {}
    for level, key in parts:
        levels.setdefault(level, []).append((level, key))
    deeper = b""
    for level in sorted(levels, reverse=True):
        own = levels[level]
        found |= {combined(level, own), combined(level, own + levels.get(level + 1, []))}
        # all that is quoted from this level on, each level by the hash of what lies below it
        mixed = blake2b(b"".join(key for _, key in own) + b"|" + (deeper if level + 1 in levels else b""), digest_size=16)
        deeper = mixed.digest()
        found.add(combined(level, [(level, deeper)]))
    return found


def _stretch(sent: Column, kind: str) -> Column:
    """A part of all time that ``sent`` lies in; later times never lie in an earlier part."""
    if kind == "string":
        return sent.substr(1, 10)
    if kind.startswith("timestamp"):
        return F.date_trunc("day", sent)
    return sent if kind == "date" else F.floor(sent / 86_400)


def _latest_authors(keys: DataFrame, kind: str) -> DataFrame:
    """``key``, ``sent`` and ``author`` (sent, message_id), the latest one before ``sent``, for quoted ``keys``."""
    own = F.when(F.col("base") == 0, F.struct("sent", "message_id"))
    moments = keys.groupBy("key", "sent").agg(F.max(own).alias("author"), F.max(F.col("base") > 0).alias("quoted")).withColumn(
        "stretch", _stretch(F.col("sent"), kind))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    near = moments.withColumn("near", F.max("author").over(before("key", "stretch").orderBy("sent")))
    # a key with many messages is searched stretch by stretch
    far = moments.groupBy("key", "stretch").agg(F.max("author").alias("author")).select(
        "key", "stretch", F.max("author").over(before("key").orderBy("stretch")).alias("far")).where("far IS NOT NULL")
    return (near.where("quoted").join(far, ["key", "stretch"], "left")
            .select("key", "sent", F.coalesce("near", "far").alias("author")).where("author IS NOT NULL"))


def _parents(parsed: DataFrame, kind: str) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages that quote a known one."""
    keys = parsed.select("message_id", "sent", F.explode("keys").alias("k")).select("message_id", "sent", "k.*")
    found = keys.where("base > 0").join(_latest_authors(keys, kind), ["key", "sent"])
    # the shallowest level that is known counts
    nearest = stored(found.groupBy("message_id").agg(F.collect_set(F.struct("base", "author")).alias("found")).select(
        "message_id", F.array_min("found")["base"].alias("base"),
        F.filter("found", lambda f: f["base"] == F.array_min("found")["base"])["author"].alias("authors")), "quoted-authors")
    several = nearest.where("size(authors) > 1").join(parsed.select("message_id", "parts"), "message_id").select(
        "message_id", "base", "parts", F.explode("authors").alias("author"))
    wrote = parsed.select(F.col("message_id").alias("author_id"), F.col("parts").alias("wrote"))

    def evidence(shared: Column) -> Column:
        size = lambda some: F.aggregate(F.filter(shared, some), F.lit(0), lambda a, p: a + p["size"])
        return F.struct(size(lambda p: p["level"] == 0).alias("own"), size(lambda p: p["level"] > 0).alias("deeper"))

    quoted = F.transform("parts", lambda p: F.struct((p["level"] - F.col("base")).alias("level"), p["key"].alias("key"), p["size"].alias("size")))
    best = (several.join(wrote, F.col("author.message_id") == F.col("author_id"))
            .withColumn("evidence", let(F.array_intersect(quoted, "wrote"), evidence))
            .groupBy("message_id").agg(F.max(F.struct("evidence", "author")).alias("best"))
            .select("message_id", F.col("best.author.message_id").alias("parent_id")))
    return nearest.where("size(authors) = 1").select(
        "message_id", F.col("authors")[0]["message_id"].alias("parent_id")).unionByName(best)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id, sent, text), one row for each message.

    ``parent_id`` is the earlier message that wrote most of what the message
    quotes at the first level; on a tie the one that shares more of the deeper
    levels, then the latest one.  If nobody is known to have written the first
    level, the next one that is known counts.  ``conversation_id`` is the message at
    the beginning, ``turn`` the number of answers from there, and ``text`` the
    author's own words without quotations.  Sorted by conversation_id, turn and
    sent, answers follow what they answer.  Messages that quote nothing known
    begin a conversation; null and empty texts stay, as empty ones.  Rows without
    an id or a sent time are left out, and of rows with one id the first text stays.
    """
    ship_package(messages.sparkSession)
    kind = {c: messages.schema[c].dataType.simpleString() for c in ("message_id", "sent")}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.binary()), ("size", pa.int32())]))
        keys = pa.list_(pa.struct([("base", pa.int32()), ("key", pa.int64())]))
        for batch in batches:
            own, found, looked = [], [], []
            for text in batch.column("text"):
                cut = passages(text.as_py() or "")
                own.append("\n\n".join(t for level, t in cut if not level))
                found.append([{"level": level, "key": passage_key(t), "size": len("".join(t.split()))} for level, t in cut])
                looked.append([{"base": base, "key": key} for base, key in context_keys([(p["level"], p["key"]) for p in found[-1]])])
            yield pa.RecordBatch.from_arrays([batch.column("message_id"), batch.column("sent"), pa.array(own, pa.string()),
                                              pa.array(found, parts), pa.array(looked, keys)],
                                             ["message_id", "sent", "text", "parts", "keys"])

    single = messages.where("message_id IS NOT NULL AND sent IS NOT NULL").groupBy("message_id").agg(
        F.min(F.struct("sent", F.col("text").cast("string").alias("text"))).alias("m")).select("message_id", "m.*")
    parsed = stored(single.mapInArrow(parse, f"message_id {kind['message_id']}, sent {kind['sent']}, text string, "
                                             "parts array<struct<level: int, key: binary, size: int>>, "
                                             "keys array<struct<base: int, key: long>>"), "parsed-messages")
    linked = stored(parsed.select("message_id").join(_parents(parsed, kind["sent"]), "message_id", "left"), "answers")

    # every round doubles how far up the messages see that don't yet see the beginning
    start = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                          F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("turn"), F.col("parent_id").isNull().alias("done"))
    seen, left = start.where("done"), start.where("NOT done")
    while left.limit(1).count():
        upper = seen.unionByName(left).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"), "done")
        further = checkpointed(left.drop("done").join(upper, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), "done"))
        seen, left = seen.unionByName(further.where("done")), further.where("NOT done")
    seen = seen.drop("done")
    return (parsed.select("message_id", "sent", "text").join(linked, "message_id").join(seen, "message_id")
            .select(F.col("top").alias("conversation_id"), "turn", "sent", "message_id", "parent_id", "text"))
