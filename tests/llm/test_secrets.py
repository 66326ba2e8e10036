"""Secret spans against the plain expressions. All credentials here are made up for the test."""

import hashlib
import random
import re
import string
import time

from ledgerforge.llm import secrets

KEY = "AKIA" + "QX7P" * 4
TEXTS = [None, "", "nothing here", f"é {KEY} x", "password=abc token: 'abcdef' API_KEY = \"a.b=c/d\"",
         "password=token:abcdefg", "f" * 24 + " " + "e" * 23, "token=" + "0a" * 20, KEY[:-1],
         "key Zk8vQ2xT9pLw4RbN7yHc3MdF6sGa1JeU end", "550e8400-e29b-41d4-a716-446655440000",
         "internationalization-misunderstandings", "D41D8CD98F00B204E9800998ECF8427E", "secret:" * 3000 + "abcdef",
         "PaſſWord=123456 toKen=1234567"]


def base(text):
    out = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
        if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(out)]


def test_known_forms_and_random_strings(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    rows = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert [s for s in rows[i] if not s.startswith("random")] == base(text or ""), text
    assert [i for i, spans in rows.items() if any(s.startswith("random") for s in spans)] == [8, 9]
    assert rows[9] == ["random:4:36"]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_long_log_of_identifiers_takes_seconds():
    draw = random.Random(9)
    ids = ["%024x" % draw.getrandbits(96) for _ in range(400_000)]
    started = time.monotonic()
    spans = secrets.find_spans("\n".join(ids), lambda s: len(s))
    assert time.monotonic() - started < 60
    assert len(spans) == len(ids) and {k for _, _, k in spans} == {"hex"}


def test_random_keys_behind_words_of_a_path(spark):
    draw, path = random.Random(5), "see /download/files/archive/"
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=n)) for n in (20, 24) for _ in range(500)]
    keys += [k[:9] + "_" + k[9:] for k in keys[:100]]
    docs = spark.createDataFrame([(i, f"{path}{k}/info") for i, k in enumerate(keys)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    missed = [k for i, k in enumerate(keys) if not any(a < len(path) + len(k) and len(path) < b for a, b in found[i])]
    assert not missed


def test_documents(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    seen = 0
    for r in secrets.document_secrets(spark, medium).collect():
        want = base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in want) for k in secrets.KINDS[:3]]
        assert set(want) <= {*r.spans.split(",")}
        seen += len(want)
    assert seen > 10
