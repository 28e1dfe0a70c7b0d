"""Piece encoding, similarity groups, toxicity, conversations and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

import corpus_pipeline
from meterflow.llm import chat_quotes, jaccard_orders, piece_viterbi, weak_toxicity
from meterflow.llm.components import connected_components
from tests.llm.rows import odd_texts, sentence, table


def small_model(rng, byte_fallback):
    """A unigram model with made-up pieces and scores."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [(f"<0x{b:02X}>", 0, 6) for b in range(256)] if byte_fallback else []
    drawn = {rng.choice(["", "▁"]) + "".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))) for _ in range(300)}
    pieces += [(p, -rng.randint(1, 64) / 4, 1) for p in sorted(drawn | {"▁", "▁▁"})]
    for text, score, kind in pieces:
        model.pieces.add(piece=text, score=score, type=kind)
    return model


def test_pieces_equal_the_library_and_decode():
    rng = random.Random(2)
    for byte_fallback in (True, False):
        model = small_model(rng, byte_fallback)
        library = SentencePieceProcessor(model_proto=model.SerializeToString())
        encoder = piece_viterbi.PieceEncoder(piece_viterbi.model_of(model), most_words=100)
        for _ in range(1500):
            text = "".join(rng.choice("abcéé  \nx\U0001F600") for _ in range(rng.randint(0, 40)))
            ids = encoder.encode(text)
            assert ids.tolist() == library.encode(text), repr(text)
            assert not byte_fallback or encoder.decode(ids) == text
        long = "abcé" * 100
        assert encoder.encode(long).tolist() == library.encode(long) and max(map(len, encoder)) <= piece_viterbi.LONGEST_KEPT


def test_piece_columns(spark):
    docs = table(spark, odd_texts()).withColumnRenamed("row", "n_tokens")
    got = piece_viterbi.encode_pieces(docs, piece_viterbi.model_of(small_model(random.Random(1), True)))
    assert got.columns == ["doc_id", "text", "source", "start", "token_ids", "n_tokens", "round_trip"]
    rows = got.collect()
    assert len(rows) == len(odd_texts()) and all(r["round_trip"] and len(r["token_ids"]) == r["n_tokens"] for r in rows)


def brute_groups(texts, size=3, limit=90):
    sets = []
    for _, text in texts:
        own = (text or "").encode().lower().split()
        sets.append(set(zip(*(own[k:] for k in range(size)))) if len(own) >= size else {tuple(own)} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= limit * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, texts):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=repr)


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(9)
    texts = odd_texts()
    for base in range(6):
        words = sentence(rng, rng.choice([8, 40, 150])).split()
        for k in range(25):  # near copies on both sides of the limit, some reached through others only
            own = list(words)
            for _ in range(rng.randint(0, 1 + len(own) // 50)):
                own[rng.randrange(len(own))] = sentence(rng, 1)
            texts.append((100 * base + 100 - k, " ".join(own)))
    want = brute_groups(texts)
    for block in (4_000_000, 1000):  # whole groups, and groups in blocks
        got = jaccard_orders.link_similar(table(spark, texts), block_shingles=block)
        assert sorted(map(tuple, got.collect()), key=repr) == want
    kept = jaccard_orders.keep_one_of_each(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, c in want if i == c}


def test_near_copies_by_other_lengths_and_limits(spark):
    rng = random.Random(12)
    texts = odd_texts() + [(10, "one two three four"), (11, "one two three four")]
    for base in range(8):
        words = sentence(rng, rng.choice([30, 200])).split()
        for k in range(12):
            own = list(words)
            for _ in range(rng.randint(0, 1 + len(own) // 40)):
                own[rng.randrange(len(own))] = sentence(rng, 1)
            texts.append((100 * base + 100 - k, " ".join(own)))
    for block in (4_000_000, 1000):
        got = jaccard_orders.link_similar(table(spark, texts), words=5, least=80, block_shingles=block)
        assert sorted(map(tuple, got.collect()), key=repr) == brute_groups(texts, 5, 80)


def test_unrelated_documents_with_a_common_token_stay_apart():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(30):  # made-up sets in families; members of a family differ in a few tokens
        own = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
        sets += [np.unique(np.concatenate([own[k:], rng.integers(0, 2 ** 63, k).astype(np.uint64)])) for k in (0, 4, 8, 12)]
    token = rng.integers(0, 3, len(sets))
    order = np.lexsort(([len(s) for s in sets], token))
    sketches = np.array([np.frombuffer(jaccard_orders.sketch(sets[i]), np.uint8) for i in order])
    group = jaccard_orders.sketch_groups(token[order], np.array([len(sets[i]) for i in order]), sketches)
    found = {(token[i], order[g]): set() for i, g in zip(order, group)}
    for i, g in zip(order, group):
        found[token[i], order[g]].add(i)
    want = {(t, f): {i for i in range(4 * f, 4 * f + 4) if token[i] == t} for t in range(3) for f in range(30)}
    assert sorted(map(sorted, found.values())) == sorted(sorted(w) for w in want.values() if w)


def test_shared_tokens_alone_make_no_group(spark):
    rng = random.Random(8)
    # made-up texts in a chain: each shares half of its words with the next one, but none is a near copy
    parts = [sentence(rng, 60) for _ in range(41)]
    rows = table(spark, [(i, f"{a} {b}") for i, (a, b) in enumerate(zip(parts, parts[1:]))])
    sets = jaccard_orders._describe(rows.selectExpr("doc_id", "text", "doc_id AS text_key"), 3, 90).withColumnRenamed("doc_id", "row")
    assert jaccard_orders._candidate_groups(sets, sets.where("false").select("row"), 90).count() == 0


def test_pipeline_drops_edited_and_extended_copies(spark):
    rng = random.Random(13)
    first, second = sentence(rng, 200).split(), sentence(rng, 500)
    edited = [sentence(rng, 1) + "x" if i in (30, 70, 110, 150) else w for i, w in enumerate(first)]
    texts = [(1, " ".join(first)), (2, " ".join(edited)), (3, second), (4, f"{second} {sentence(rng, 80)}"), (5, sentence(rng, 200))]
    kept = dict(corpus_pipeline.STAGES)["near copies"](spark, table(spark, texts), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3, 5}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (1000, 1001), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def toxic_rows(rng, n):
    """Neutral made-up words; a few of them play the part of insults."""
    insults = ["zzork", "blargh", "quix"]
    rows = []
    for i in range(n):
        words, toxic = sentence(rng, 60).split(), int(i % 6 == 0)
        for _ in range(2 * toxic):
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_classifier_learns_from_rare_sets_by_their_number(spark):
    # feature 0 stands in one large kind of documents, feature 1 in many kinds of one document each
    rows = [([0], 3000, 0.95), ([], 3000, 0.05)] + [([1, *(2 + b for b in range(11) if i >> b & 1)], 1, 0.95) for i in range(2048)]
    weights = weak_toxicity.fit_linear(spark.createDataFrame(rows, "found array<int>, n long, target double"), 13)
    chance = lambda *found: 1 / (1 + np.exp(-weights[-1] - sum(weights[i] for i in found)))
    assert abs(chance(0) - 0.95) < 0.03 and abs(chance(1) - 0.95) < 0.03 and abs(chance() - 0.05) < 0.03


def test_toxicity_on_held_out_documents(spark):
    rows = toxic_rows(random.Random(10), 600)
    docs = table(spark, [(i, t) for i, t, _ in rows] + [(None, None), (9000, "")])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in weak_toxicity.score_toxicity(docs, labels).collect()}
    held = [(got[i], y) for i, _, y in rows if got[i]["held_out"]]
    assert len(got) == 602 and 60 < len(held) < 180
    assert sum(r["predicted"] == y for r, y in held) >= 0.98 * len(held)
    assert got[9000]["predicted"] == 0 and 0 <= got[9000]["score"] < 0.5
    without = weak_toxicity.score_toxicity(docs, labels.limit(0)).agg({"score": "max"}).first()[0]
    assert without == 0


def test_conversations_from_quotations(spark):
    """The messages are made up for the test."""
    mails = [("a", 1, "Shall we meet on Monday?\n\nI bring the plans."), ("b", 2, "Monday is fine.\n\nAnn wrote:\n> Shall we meet\n>  on monday?"),
             ("c", 3, "> Monday is fine.\n> > Shall we meet on Monday?\nGood, then see you."), ("d", 3, ">I bring the plans.\nWhich ones?"),
             ("e", 4, "> never written\nHello"), ("f", 5, None), ("f", 5, None), (None, 6, "x"), ("g", 0, "> Good, then see you.\nearlier")]
    got = {r["message_id"]: (r["conversation_id"], r["turn"], r["parent_id"], r["text"]) for r in
           chat_quotes.link_quotations(spark.createDataFrame(mails, "message_id string, sent long, text string")).collect()}
    assert got == {"a": ("a", 0, None, mails[0][2]), "b": ("a", 1, "a", "Monday is fine."), "c": ("a", 2, "b", "Good, then see you."),
                   "d": ("a", 1, "a", "Which ones?"), "e": ("e", 0, None, "Hello"), "f": ("f", 0, None, ""), "g": ("g", 0, None, "earlier")}


def conversations(spark, mails, kind="long"):
    rows = chat_quotes.link_quotations(spark.createDataFrame(mails, f"message_id string, sent {kind}, text string")).collect()
    return {r["message_id"]: (r["conversation_id"], r["parent_id"]) for r in rows}


def test_replies_to_common_messages_stay_in_their_conversations(spark):
    """The messages are made up for the test."""
    mails = []
    for k in range(30):  # every second message is the same in all conversations
        mails += [(f"{k}a", 10 * k, f"Question number {k}?"), (f"{k}b", 500_000 + k, f"Thanks.\n\n> Question number {k}?"),
                  (f"{k}c", 1_000_000 - k, f"Answer {k}\n\n> Thanks.\n> > Question number {k}?")]
    # the passages alone were last written by others; only one message holds both, and one that was trimmed
    mails += [("p", 1, "Yes.\n\nNo."), ("q", 2, "Yes."), ("r", 3, "No."), ("s", 4, "> Yes.\n>\n> No.\nWhich one?")]
    got = conversations(spark, mails)
    assert all(got[f"{k}c"] == (f"{k}a", f"{k}b") and got[f"{k}b"] == (f"{k}a", f"{k}a") for k in range(30))
    assert got["s"] == ("p", "p")
    days = [(i, f"2024-01-{1 + sent % 28:02} {sent:08}", text) for i, sent, text in mails[-4:]]
    assert conversations(spark, days, "string")["s"] == ("p", "p")


def test_deeper_quotations_bridge_missing_messages(spark):
    """The messages are made up for the test."""
    mails = [("a", 1, "Where is the key?"), ("b", 2, None), ("c", 3, "Found it.\n> \n> > Where is the key?"),
             ("d", 4, "Good.\n> a lost message\n> > Found it.\n> > > Where is the key?")]
    assert conversations(spark, mails) == {"a": ("a", None), "b": ("b", None), "c": ("a", "a"), "d": ("a", "c")}


def test_empty_tables(spark):
    none = table(spark, [])
    assert jaccard_orders.link_similar(none).count() == 0
    assert weak_toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert chat_quotes.link_quotations(spark.createDataFrame([], "message_id string, sent long, text string")).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, sf_small)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    assert corpus_pipeline.run(spark, sf_small).where("round_trip").count() == docs.count()
