"""Phrase search against a plain scan of every text."""

import re

from ledgerforge.llm import phrase_index


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(docs, items, size=10):
    phrases = {}
    for item, text in items:
        w = words(text)
        if item is not None and w:
            n = min(size, len(w))
            for i in range(len(w) - n + 1):
                phrases.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(w) - n + 1):
                if at := phrases.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= at
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


LINE = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, LINE), (2, "Grün-blau"), (3, None), (4, "..."), (None, "alpha"), (1, LINE),
         (10, "aa aa aa aa aa aa aa aa aa aa aa"), (11, "solo")]
DOCS = [(1, f"x {LINE.upper()}! y {LINE[4:]}"), (2, None), (3, ""), (4, "grün, BLAU grün"), (5, "aa " * 40),
        (None, LINE), (5, "solo"), (6, "one two three four five six seven eight nine"),
        (7, "eleven ten nine eight seven six five four three two one"), (8, ("word " * 30 + LINE + " ") * 300)]


def test_exact_matches_equal_a_scan(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    got = phrase_index.find_contamination(docs, items).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in got], key=repr) \
        == expected(DOCS, ITEMS)
    near = {r.doc_id: r.near_item_ids for r in got}
    assert near[7] == [1] and near[6] == []


def test_blocks_of_items_add_up(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    blocks = phrase_index.phrase_blocks
    monkeypatch.setattr(phrase_index, "phrase_blocks", lambda s, i, n: blocks(s, i, n, block_words=5))
    got = phrase_index.find_contamination(docs, items).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in got], key=repr) \
        == expected(DOCS, ITEMS)


def test_passage_that_many_items_and_documents_share(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "CHUNK", 1000)
    docs = [(i, f"w{i} {LINE} aa bb x{i % 7}") for i in range(3000)] + [(i, f"own words {i}") for i in range(3000, 4000)]
    items = [(i, f"{LINE} i{i % 50}") for i in range(400)] + [(1000, "aa bb")]
    got = phrase_index.find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                          spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()], key=repr) \
        == expected(docs, items)


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, LINE, 5)], "doc_id bigint, text string, n_hit int")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert phrase_index.find_contamination(docs, none).first().n_hit == 0
    assert phrase_index.find_contamination(docs.limit(0), none).count() == 0
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert phrase_index.drop_contaminated(docs, items).count() == 0
    assert phrase_index.drop_contaminated(docs, none).first() == (1, LINE, 5)


def test_documents_match_a_scan(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text")
    got = phrase_index.benchmark_contamination(spark, small).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in got], key=repr) \
        == expected(docs.collect(), items.collect())
    assert any(r.contaminated for r in got)


def test_repeated_items_are_collected_once(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "_phrases", lambda rows, size: len(rows))
    items = spark.createDataFrame([(1, "one two three four")] * 50, "item_id bigint, text string")
    assert [b.value for b in phrase_index.phrase_blocks(spark, items, 2, block_words=4)] == [1]
