"""Patience alignment, and the deletion of shared blocks against a scan of all pairs."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerforge.llm import line_alignment
from ledgerforge.llm.line_alignment import align, common_blocks

BLOCK = ["The first line of a passage that several documents hold.", "A second line.", "And a third one, longer."]


def shared_lines(a, b, least):
    """Lines of b in common runs with enough text, by comparing each line with each."""
    gone, sizes = set(), np.cumsum([0, *map(len, b)])
    names = {x: k for k, x in enumerate({*a, *b})}
    of_b, before = np.array([names[x] for x in b]), np.zeros(len(b) + 1, int)
    for x in [*a, None]:
        now = np.append(0, np.where(of_b == names.get(x, -1), before[:-1] + 1, 0))
        for end in np.flatnonzero((before > 0) & (np.append(now[1:], 0) == 0)):
            if sizes[end] - sizes[end - before[end]] >= least:
                gone |= set(range(end - before[end], end))
        before = now
    return gone


def expected(docs, least=80):
    split = [[x for x in (t or "").split("\n") if x] for _, t in docs]
    known, out = [set(x) for x in split], []
    for (doc, text), b, lines in zip(docs, split, known):
        gone = set()
        for (d, _), a, others in zip(docs, split, known):
            if None not in (d, doc) and d < doc and not lines.isdisjoint(others):
                gone |= shared_lines(a, b, least)
        full, kept = -1, []
        for x in (text or "").split("\n"):
            full += bool(x)
            if not x or full not in gone:
                kept.append(x)
        out.append((doc, "\n".join(kept) if gone else text, len(b), len(gone)))
    return sorted(out, key=repr)


@given(st.lists(st.sampled_from("abcdefgh"), max_size=12), st.lists(st.sampled_from("abcdefgh"), max_size=12))
def test_alignment_keeps_order_and_finds_equal_texts(a, b):
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert align(a, a) == [(i, i) for i in range(len(a))]


def test_moved_line_does_not_break_the_anchors():
    assert align(list("abcdef"), list("eabcdf")) == [(0, 1), (1, 2), (2, 3), (3, 4), (5, 5)]


@given(st.lists(st.sampled_from("abcd"), max_size=12), st.lists(st.sampled_from("abcd"), max_size=12),
       st.integers(1, 9))
def test_all_common_blocks_of_two_texts_are_found(a, b, least):
    a, b = ([x * (ord(x) - 96) for x in lines] for lines in (a, b))
    ids = [[ord(x[0]) ** 9 for x in lines] for lines in (a, b)]
    assert common_blocks(*ids, [*map(len, b)], least) == sorted(shared_lines(a, b, least))


def test_every_common_run_is_aligned_in_time():
    a = list(range(50_000))
    assert line_alignment.aligned_runs(a, a[::-1]) == {*a}
    assert line_alignment.aligned_runs([1, 2, 3, 4, 5, 9], [4, 5, 3, 1, 7, 2, 4]) == {1, 2, 3, 4, 5}


def test_a_passage_goes_each_time_it_is_repeated():
    a, b = [9, 1, 2, 3, 8], [5, 1, 2, 3, 6, 1, 2, 3, 7]
    assert common_blocks(a, b, [30] * 9, 80) == [1, 2, 3, 5, 6, 7]


DOCS = [(3, "\n".join(["Own start.", *BLOCK, "Own end."])), (7, "\n".join(["Other.", "", *BLOCK])), (5, None), (6, ""),
        (9, "\n".join(BLOCK)), (None, "\n".join(BLOCK)), (8, BLOCK[1]), (4, "\n".join([*BLOCK[:2], "x", BLOCK[2]])),
        (9, "\n\n".join(["New.", *BLOCK])), (10, "\n".join(["line"] * 4000)), (11, "\n".join(["line"] * 3999))]


def test_later_documents_lose_shared_blocks(spark):
    docs = spark.createDataFrame([(*d, 5, "g") for d in DOCS], "doc_id bigint, text string, n_chars int, gone string")
    got = line_alignment.remove_common_blocks(docs).collect()
    assert sorted(map(tuple, got), key=repr) == expected(DOCS)
    left = line_alignment.drop_common_blocks(docs)
    assert left.schema == docs.schema
    rows = {(r.doc_id, r.text): r for r in left.collect()}
    assert rows[7, "Other.\n"].n_chars == 7 and rows[3, DOCS[0][1]].n_chars == 5
    assert (5, None) in rows and (6, "") in rows and len([k for k in rows if k[0] == 9]) == 1
    assert line_alignment.drop_common_blocks(docs.limit(0)).count() == 0


def test_block_goes_though_its_lines_are_scattered_in_earlier_documents(spark):
    docs = [(1, BLOCK[0]), (2, "x\n" + BLOCK[1]), (3, BLOCK[2]), (4, "\n".join(BLOCK)), (5, "\n".join(["y", *BLOCK]))]
    got = line_alignment.remove_common_blocks(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == expected(docs)
    assert (5, "y", 4, 3) in map(tuple, got)


def test_copies_with_blank_lines_go_whole(spark):
    docs = [(1, "\n\n".join(BLOCK)), (2, "\n\n".join(BLOCK)), (3, "\n\n\u00a0\n".join(BLOCK)), (4, "\n\n")]
    left = line_alignment.drop_common_blocks(spark.createDataFrame(docs, "doc_id bigint, text string"), 10)
    assert sorted(r.doc_id for r in left.collect()) == [1, 4]


def test_documents(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(map(tuple, line_alignment.shared_line_blocks(spark, small).collect()), key=repr)
    assert got == expected(docs)
    assert any(r[3] for r in got)
