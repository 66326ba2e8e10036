"""Removal of repeated passages against a dictionary of all word runs."""

import re

import numpy as np
from pyspark.sql import functions as F

from ledgerforge.llm import repeated_spans


def expected(docs, size=13):
    first, split = {}, [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    for doc, w in split:
        for i in range(len(w) - size + 1 if doc is not None else 0):
            key = tuple(w[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, w in split:
        gone = set()
        for i in range(len(w) - size + 1 if doc is not None else 0):
            if first[tuple(w[i:i + size])] < doc:
                gone |= set(range(i, i + size))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def result(df):
    return sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in df.collect()], key=repr)


A = " ".join(f"a{i}" for i in range(20))
B = " ".join(f"b{i}" for i in range(13))
DOCS = [(5, f"start {A} middle {B} end"), (3, f"{A}\n\nother words\t{B}"), (9, B), (2, None), (4, ""),
        (None, A), (7, f"{A} {A}"), (7, f"{A} {A}"), (1, "w " * 50), (8, "w " * 14 + B[:-1]),
        (-4, f"{B} x {A[:-4]}"), (10, f"{A[:30]} {A}")]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(*r, 0) for r in DOCS], "doc_id bigint, text string, prints int")
    assert result(repeated_spans.remove_repeated_spans(docs)) == expected(DOCS)


def test_copies_across_partitions_and_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_EDGES", 20)
    rows = DOCS + [(100 + i, f"n{i} {A} {B}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    assert result(repeated_spans.remove_repeated_spans(docs)) == expected(rows)


def test_paths_name_the_first_document(spark):
    docs = spark.createDataFrame(DOCS[:2], "doc_id bigint, text string")
    spans = repeated_spans.remove_repeated_spans(docs).filter("doc_id = 5").first().spans
    assert [tuple(x) for x in spans] == [(1, 20, 3), (22, 13, 3)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_spans.remove_repeated_spans(docs).count() == 0


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    want = expected(docs.collect())
    assert result(repeated_spans.remove_repeated_spans(docs)) == want
    got = repeated_spans.repeated_passages(spark, small)
    texts = spark.createDataFrame(want, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    texts = texts.select("doc_id", "n_words", "n_removed", F.sha2("text", 256))
    assert sorted(map(tuple, got.drop("spans").collect())) == sorted(map(tuple, texts.collect()))


def test_rows_that_share_an_id_keep_their_own_passages(spark):
    rows = [(1, f"x {A}"), (1, f"{B} y"), (2, f"{A} {B}"), (3, f"p q {A}"), (3, f"{B} r {A}"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert result(repeated_spans.remove_repeated_spans(docs)) == expected(rows)


def test_long_periodic_copies(spark):
    rows = [(i, "a b c " * 3000 + f"end{i}") for i in range(3)] + [(9, "c " + "a b c " * 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert result(repeated_spans.remove_repeated_spans(docs)) == expected(rows)


def test_touching_pieces_compact(spark):
    pieces = spark.createDataFrame(
        [(5, 0, 4, 1, 10), (5, 4, 3, 1, 14), (5, 9, 1, 1, 19), (5, 7, 2, 2, 17), (6, 4, 3, 1, 14), (5, 4, 3, 1, 14)],
        "doc_id bigint, start int, edges int, source bigint, source_start int")
    got = sorted(map(tuple, repeated_spans.compact_paths(pieces, 13).collect()))
    assert got == [(5, 0, 19, 1, 10), (5, 7, 14, 2, 17), (5, 9, 13, 1, 19), (6, 4, 15, 1, 14)]


def test_only_words_of_the_source_go():
    own = np.arange(40, dtype=np.uint8)
    theirs = own.copy()
    theirs[20] = 99
    answer = {"start": 0, "source": 3, "source_start": 0, "words": 40, "variant": 0, "block": 0,
              "checks": theirs.tobytes()}
    assert repeated_spans._confirmed(own, [answer], 13) == [(0, 20, 3), (21, 19, 3)]
    assert repeated_spans._confirmed(own + 1, [answer], 13) == []
