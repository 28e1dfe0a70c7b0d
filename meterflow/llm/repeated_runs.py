"""Stretches of a text that repeat the same words over and over.

Equal stretches of 1, 2, 4, 8, ... words get equal names (a dictionary of basic
factors): a stretch of twice the length is named by the names of its halves.
Where a stretch comes again within twice its length, again and again at the same
distance, that distance is a period.  Neighbouring places with one distance make
up a run, and the pieces of a run found at several lengths are joined.

Only stretches that come twice in a text can hold longer ones that do, so
few places are left after the first lengths.  Many texts are searched at once,
as names tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package

#: A run is at least so many words and so many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text searched at once; a longer text is searched alone.
BLOCK_BYTES = 4_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _repeats(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose name comes again later, the distances to there, and which ``places`` have a name that is not unique."""
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    here, there = order[:-1][again], order[1:][again]
    repeated = np.zeros(len(names), bool)
    repeated[here] = repeated[there] = True
    return places[here], places[there] - places[here], repeated


def _joined(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches (start, end, period), those with one period and at least a period in common as one."""
    order = np.lexsort((end, start, period))
    start, end, period = start[order], end[order], period[order]
    # ends grow with the period here, so that a running maximum stays within one period
    room = int(end.max(initial=0)) + 1
    reach = np.maximum.accumulate(end + period * room) - period * room
    new = np.ones(len(start), bool)
    new[1:] = (period[1:] != period[:-1]) | (start[1:] + period[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    return start[first], reach[last], period[first]


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and smallest period of all runs in ``words``, by start and then period.

    ``words`` holds the numbers of the words of several texts one after another,
    ``texts`` the number of each one's text; no run crosses from one text to another.
    """
    places = np.arange(len(words))
    names = np.unique(texts * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]
    found = [np.zeros((3, 0), np.int64)]
    size = 1
    while len(places):
        here, distance, repeated = _repeats(names, places)
        near = distance <= 2 * size
        here, distance = here[near], distance[near]
        order = np.lexsort((here, distance))
        here, distance = here[order], distance[order]
        ends = np.ones(len(here), bool)
        ends[:-1] = (np.diff(here) != 1) | (np.diff(distance) != 0)
        last = np.flatnonzero(ends)
        first = np.append(-1, last)[:len(last)] + 1
        found.append(np.stack([here[first], here[last] + distance[last] + size, distance[last]]))
        # names of twice the length, for places where both halves come twice
        places, names = places[repeated], names[repeated]
        half = np.searchsorted(places, places + size)
        whole = half < len(places)
        whole[whole] = places[half[whole]] == places[whole] + size
        pairs = names[whole] * (int(names.max(initial=0)) + 1) + names[half[whole]]
        places, names = places[whole], np.unique(pairs, return_inverse=True)[1]
        size *= 2
    start, end, period = _joined(*np.concatenate(found, axis=1))
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _search(texts: list[bytes]) -> tuple[list[list[dict[str, int]]], list[str]]:
    """Runs and collapsed text of each of ``texts``."""
    split = [text.split() for text in texts]  # bytes are split at ASCII white space only
    sizes = np.array([len(words) for words in split], np.int64)
    begin = np.cumsum(sizes) - sizes
    every = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), sizes)
    start, end, period = find_runs(every.indices.to_numpy().astype(np.int64), owner)
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, end, -1)
    kept = np.cumsum(cover[:-1]) == 0
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    for s, e, p in zip(start.tolist(), end.tolist(), period.tolist()):
        text = int(owner[s])
        runs[text].append({"start": s - int(begin[text]), "length": e - s, "period": p})
    collapsed = []
    for words, at, found in zip(split, begin.tolist(), runs):
        left = [w for w, keep in zip(words, kept[at:at + len(words)].tolist()) if keep] if found else words
        collapsed.append(b" ".join(left).decode())
    return runs, collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Repeated stretches of every text of ``docs`` (doc_id, text).

    Returns doc_id, runs (start and length in words, and period; by start and
    then period) and collapsed, the words outside of repetitions joined by single
    spaces: of each run its first period stays.  Words are parted by ASCII white
    space.  Null, empty and blank texts have no runs and collapse to an empty text.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            done, block, size = 0, [], 0
            for place, text in enumerate(batch.column("text"), 1):
                block.append((text.as_py() or "").encode())
                size += len(block[-1])
                if size >= BLOCK_BYTES or place == batch.num_rows:
                    runs, collapsed = _search(block)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[done:place], pa.array(runs, runs_type), pa.array(collapsed, pa.string())],
                        ["doc_id", "runs", "collapsed"])
                    done, block, size = place, [], 0

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {doc_id}, runs {RUNS}, collapsed string")


def report_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each row of ``docs``.

    Of equally long runs the first one counts, then the one of the shortest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), "longest.length",
        (-F.col("longest.p")).alias("period"), F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
