"""Personal data against plain expressions. All names, numbers and addresses here are made up for the test."""

import hashlib
import random
import re

from ledgerforge.llm import personal_data

TEXTS = [
    None, "", "nothing", "mail ann.lee+x@mail.example.org now", "a@b.c_d@e.f a@b.c.@x.y", "a@b a@.c @x.y a@b.c.",
    "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.255", "é𝄞 10.0.0.1 ü", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "4111111111111111" * 2, "+1 (017) 555-7713. +49 30 1234 5678- +12 +1-", "+1 5 +123456789012345678",
    "a" * 50000 + "@" + "b" * 50000, "1" * 200000, "1-" * 100000, "a.b@c.d " * 3000, "x@" + "y." * 50000,
    "1.2.3.4 " * 2000 + "+1 (017) 555-7713", "IBAN DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00",
    "SSN 123-45-6789, part 123-45-6789-0", "order 123-45-6789", "call (030) 555 1234 or +1 (030) 555 1234",
    "item (030) 555 1234"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base(text):
    """The plain expressions, leftmost and without overlap."""
    out = [(m.start(), 0, m.end(), "email")
           for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end(), "card"))
    out += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(out)]


def spans(row):
    return [f"{s.kind}:{s.start}:{s.end}" for s in row.spans]


def test_base_forms_equal_plain_expressions(spark):
    draw = random.Random(4)
    texts = TEXTS[:12] + TEXTS[15:]  # the plain e-mail expression takes quadratic time on the long ones
    texts += ["".join(draw.choices("ab1234567890.@+- ()é", k=300)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [s for s in spans(r) if s.split(":")[0] in personal_data.BASE] == base(texts[r.doc_id] or "")
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_long_unbroken_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS[12:15])], "doc_id bigint, text string")
    assert [spans(r) for r in personal_data.find_personal_data(docs).collect()] == [[], [], []]


def test_checksums_and_context(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)][-5:], "doc_id bigint, text string")
    rows = {r.doc_id - len(TEXTS): r for r in personal_data.find_personal_data(docs).collect()}
    assert spans(rows[-5]) == ["iban:5:32"]
    assert spans(rows[-4]) == ["ssn:4:15"] and spans(rows[-3]) == []
    assert spans(rows[-2]) == ["local_phone:5:19", "phone:23:40"] and spans(rows[-1]) == []
    assert [s.score for s in rows[-2].spans] == [0.6, 0.9]


def test_documents(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    seen = set()
    for r in personal_data.document_personal_data(spark, medium).collect():
        want = base(texts[r.doc_id])
        kinds = [s.split(":")[0] for s in want]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in personal_data.BASE]
        assert set(want) <= {*r.spans.split(",")}
        seen |= {*kinds}
    assert seen == {*personal_data.BASE}
