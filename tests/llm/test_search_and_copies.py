"""Exact copies, ranked search and repeated runs against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.exact_copies import add_counts, drop_copies, find_copies, frequent_digests, text_digest
from meterflow.llm.ranked_search import BLOCK, TermList, build_index, pack_lists, search
from meterflow.llm.repeated_runs import collapse_runs, report_runs
from tests.llm.rows import DOCS, odd_texts, table


def test_copies_match_plain_grouping(spark):
    rng = random.Random(1)
    texts = ["common  text"] * 60 + ["common text"] * 40 + [f"text {rng.randint(0, 30)}{' ' * rng.randint(0, 2)}" for _ in range(120)]
    rows = list(enumerate(texts, 100)) + odd_texts()
    rng.shuffle(rows)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for counters in (2, 10, 4096):  # from one frequent text to all of them
        found = find_copies(table(spark, rows).repartition(5), counters).collect()
        assert len(found) == len(rows)
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for r in found:
            ids = by_digest[r["text_sha256"]]
            assert r["group_size"] == len(ids) and r["keep_id"] == min((i for i in ids if i is not None), default=None)
            assert not r["kept"] or r["doc_id"] == r["keep_id"]
        assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter(by_digest.keys())
    left = drop_copies(table(spark, rows), 10)
    assert left.columns == table(spark, []).columns
    assert sorted(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in left.collect()) == sorted(groups)


def test_summary_holds_every_frequent_digest(spark):
    rng = random.Random(2)
    values = [b"a"] * 300 + [b"b"] * 200 + [str(rng.randint(0, 400)).encode() for _ in range(500)]
    rng.shuffle(values)
    held = {}
    for at in range(0, 1000, 50):
        held = add_counts(held, Counter(values[at:at + 50]).items(), 9)
        assert len(held) <= 9
    true = Counter(values)
    assert all(n <= true[v] for v, n in held.items())
    assert all(held.get(v, 0) >= n - 1000 / 10 for v, n in true.items())
    rows = table(spark, [(i, v.decode()) for i, v in enumerate(values)]).select(text_digest(F.col("text")).alias("digest")).repartition(7)
    found = {bytes(r["digest"]) for r in frequent_digests(rows, 9).collect()}
    assert {hashlib.sha256(v).digest() for v in (b"a",)} <= found and len(found) <= 9


def _plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and end > start and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            size = rng.randint(1, 6 * len(unit))
            parts += (unit * 7)[:size] + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 2))]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in parts))
    texts += [" ".join("ab"[i % 2] for i in range(5)), "a " * 5, "a " * 6, "  x " * 8]
    rows = list(enumerate(texts)) + [(900 + i, t) for i, (_, t) in enumerate(odd_texts())]
    found = {r["doc_id"]: r for r in collapse_runs(table(spark, rows).repartition(3)).collect()}
    facts = {r["doc_id"]: r for r in report_runs(table(spark, rows)).collect()}
    assert len(found) == len(facts) == len(rows)
    for doc_id, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        if len(words) > 5000:
            continue
        runs = _plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in found[doc_id]["runs"]] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert found[doc_id]["collapsed"] == left
        fact = facts[doc_id]
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (fact["n_runs"], fact["start"], fact["length"], fact["period"]) == (len(runs), *best)
        assert fact["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert fact["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert fact["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_one_long_periodic_text(spark):
    """A unit of 30,000 different words four times over."""
    unit = " ".join(f"w{i}" for i in range(30_000))
    (row,) = collapse_runs(table(spark, [(1, " ".join([unit] * 4))])).collect()
    assert [tuple(r) for r in row["runs"]] == [(0, 120_000, 30_000)] and row["collapsed"] == unit


def test_packed_lists_read_back():
    rng = np.random.default_rng(4)
    key = np.unique(rng.integers(0, 40 * 100_000, 30_000))
    key = np.concatenate([key, 40 * 100_000 + np.arange(700)])
    term, doc, value = key // 100_000, key % 100_000, rng.integers(0, 1_000_001, len(key))
    packed = pack_lists(term, doc, value)
    for i, t in enumerate(packed["term"]):
        own = TermList(int(packed["n_docs"][i]), int(packed["top"][i]), packed["ends"][i].values.to_numpy(),
                       packed["tops"][i].values.to_numpy(), packed["blocks"][i].values)
        docs, values = own.entries
        assert (docs == doc[term == t]).all() and (values == value[term == t]).all() and own.top == values.max()
        assert own.tops.tolist() == [int(values[a:a + BLOCK].max()) for a in range(0, len(values), BLOCK)]


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain_search(docs, queries, most):
    terms = [(i, _terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    df = Counter(w for _, t in terms for w in set(t))
    out = {}
    for item, words in queries.items():
        scored = []
        for doc_id, t in terms:
            tf, m = Counter(t), 25 + 75 * len(t) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * tf[w] // (1000 * tf[w] + 8 * m))
                        for w in words if tf[w])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out[item] = [(i + 1, None if none else d, -s) for i, (s, none, d) in enumerate(sorted(scored)[:most])]
    return out


@pytest.mark.parametrize("shard_terms", [300, 8_000_000])
def test_search_matches_scoring_every_document(spark, shard_terms):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "É1", "The", "the"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(1200)]
    docs += [(i + 5000, t) for i, t in docs[:40]] + odd_texts()  # copies have equal scores
    items = [(i, text(rng.randint(1, 25))) for i in range(30)] + [(30, None), (31, ""), (32, "unknownword"), (None, "w1"), (3, "w7 w250"), (33, "the"), (33, "the")]
    queries = defaultdict(list)
    for item, t in dict.fromkeys(items):
        if item is not None:
            queries[item] += _terms(t)
    index = build_index(table(spark, docs).repartition(3), shard_terms)
    rows = search(index, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["item_id"], r["rank"])):
        found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    assert found == {k: v for k, v in _plain_search(docs, queries, 10).items() if v}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert find_copies(empty).count() == 0 and drop_copies(empty).count() == 0 and report_runs(empty).count() == 0
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search(build_index(empty), items).count() == 0
    assert search(build_index(table(spark, [(1, "word")])), items.limit(0)).count() == 0
