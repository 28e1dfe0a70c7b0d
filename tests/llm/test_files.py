"""Archives and token files: exact round trips, random access and damage."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from meterflow.llm import token_codes, warc_salvage
from meterflow.llm.token_codes import TokenFile, WordEncoder, pack_file
from meterflow.llm.warc_salvage import Gap, Record, record_bytes, salvage
from tests.llm.rows import odd_texts, table


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_codes_give_every_token_back():
    rng = np.random.default_rng(1)
    for ids in ([], [0], rng.integers(0, 50_000, 3000), (rng.pareto(0.7, 5000) * 10).astype(int) % 50_000, [2 ** 32 - 1, 0]):
        file = TokenFile(pack_file([5, None], [len(ids) // 2, len(ids) - len(ids) // 2], np.array(ids, np.uint32), (0, 1)))
        assert file.tokens().tolist() == list(ids) == [file.token(i) for i in range(len(ids))]
        assert file.doc_ids == [5, None]


def test_word_encoder_equals_the_tokenizer():
    text = tokenizer_json()
    whole, encoder = Tokenizer.from_str(text), WordEncoder(text, most_words=50)
    rng = random.Random(2)
    cases = ["", "\n", "a\nb", " a b", "a  b", "a \t b", "x\n\ny z", "\nq r", "it's  ok, 12 3.", "<|endoftext|> a<|endoftext|>"]
    cases += ["".join(rng.choice("ab é.,'s \n\t 1") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    cases += ["日本語の文" * 40, "a " + "xyz" * 50 + "\n" + "é" * 90 + "."]
    for case in cases:
        assert np.frombuffer(encoder.encode(case), np.uint32).tolist() == whole.encode(case, add_special_tokens=False).ids, repr(case)
    assert max(map(len, encoder)) <= token_codes.LONGEST_KEPT


def test_token_files_in_order(spark, scratch):
    texts = odd_texts()
    path = token_codes.write_token_files(table(spark, texts), tokenizer_json(), f"{scratch}/tokens", file_tokens=1000)
    got = sorted(map(tuple, token_codes.read_token_files(spark, path).collect()), key=lambda r: r[1])
    whole, at, want = Tokenizer.from_str(tokenizer_json()), 0, []
    for i, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_archives_give_pages_back(spark, scratch):
    long = "<p>ü</p>" * 50
    pages = [(3, "http://a.example/ x", long), (1, None, long), (2, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (None, "u", "no id" * 40)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc_salvage.read_archives(spark, warc_salvage.write_archives(df, f"{scratch}/warc", file_bytes=300)).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in rows} == {
        (1, "response", None), (2, "revisit", 1), (3, "revisit", 1), (4, "response", None), (5, "response", None),
        (6, "response", None), (None, "response", None)}
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in rows:
        full = html[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(full), hashlib.sha256(full).hexdigest())
        assert r["payload"] == (None if r["record_type"] == "revisit" else full)
    empty = warc_salvage.write_archives(df.limit(0), f"{scratch}/none")
    assert not os.path.exists(empty) or not [f for f in os.listdir(empty) if f.startswith("part") and os.path.getsize(f"{empty}/{f}")]


def test_salvage_after_damage():
    """The archives are damaged on purpose."""
    bodies = [f"page {i} ".encode() * 40 for i in range(6)]
    members = [record_bytes(i, "u", b, hashlib.sha256(b).hexdigest(), None, "2024-01-01T00:00:00Z") for i, b in enumerate(bodies)]
    whole = b"".join(members) + b"\0"
    assert [r.payload for r in salvage(whole)] == bodies
    second = len(members[0])
    broken = bytearray(whole)
    broken[second + 30:second + 60] = b"\x1f\x8b\x08" * 10
    items = list(salvage(bytes(broken)))
    assert [i.payload for i in items if isinstance(i, Record)] == bodies[:1] + bodies[2:]
    assert [(i.start, i.end) for i in items if isinstance(i, Gap)] == [(second, second + len(members[1]))]
    cut = list(salvage(whole[:-40]))
    assert [i.payload for i in cut[:-1]] == bodies[:-1] and isinstance(cut[-1], Gap)
    plain = [zlib.decompress(m, wbits=31) for m in members]
    mixed = b"junk" + plain[0] + plain[1][:-30] + plain[2].replace(b"page 2", b"page X", 1) + members[3] + plain[4]
    found = list(salvage(mixed))
    assert [i.payload for i in found if isinstance(i, Record)] == [bodies[0], bodies[3], bodies[4]]
    assert sum(i.end - i.start for i in found) == len(mixed)


def test_members_with_several_records():
    records = [zlib.decompress(record_bytes(i, "u", b"page %d" % i, "", None, ""), wbits=31) for i in range(4)]
    # deliberately corrupted for the test: the third record, and bytes after the last one
    plain = records[0] + records[1] + records[2].replace(b"page", b"pale") + records[3] + b"left over"
    packer = zlib.compressobj(wbits=31)
    whole = packer.compress(plain) + packer.flush()
    found = list(salvage(whole + record_bytes(9, "u", b"page 9", "", None, "")))
    assert [x.payload if isinstance(x, Record) else x.reason for x in found] == [
        b"page 0", b"page 1", "wrong block digest", b"page 3", "no record header", b"page 9"]
    assert {(x.start, x.end) for x in found[:5]} == {(0, len(whole))}
