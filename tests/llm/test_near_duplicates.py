"""Near-duplicate groups against all pairs of full shingle sets."""

import random
import re

import pytest

from ledgerforge.llm import near_duplicates


def shingles(text, size):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, len(w) > 0))}


def expected(docs, percent, size):
    sets = [shingles(t, size) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s if docs[i][0] is not None else ():
            by_shingle.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_shingle.get(x, ()) if j > i}:
            both = len(s & sets[j])
            if docs[i][0] is not None and 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    least = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted([(d, len(s), least.get(find(i)), d == least.get(find(i)))
                   for i, ((d, _), s) in enumerate(zip(docs, sets))], key=repr)


def made_rows():
    """Chains of edits, copies, and texts that are alike but below the limit."""
    pick = random.Random(5)
    rows = [(None, "a b c d"), (1, None), (2, ""), (3, "one two"), (4, "One  TWO"), (4, "one"), (5, "one two three")]
    for group in range(8):
        base = [f"g{group}w{i}" for i in range(150)]
        for copy in range(12):
            if copy % 3 != 2:
                base[pick.randrange(150)] = f"edit{group}{copy}"
            rows.append((1000 * (8 - group) - copy, " ".join(base)))
    return rows


@pytest.mark.parametrize(("percent", "size"), [(85, 3), (80, 5)])
def test_equals_all_pairs(spark, percent, size):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, bands string")
    got = near_duplicates.near_duplicate_groups(docs, percent, size).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows, percent, size)


def test_large_loose_group_in_blocks(spark, monkeypatch):
    """Copies with few to many edits: some touch only others that were edited alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    pick = random.Random(2)
    rows = []
    for i in range(120):
        words = [f"w{k}" for k in range(200)]
        for k in pick.sample(range(200), pick.randrange(14)):
            words[k] = f"x{pick.randrange(3)}"
        rows.append((i * 7 % 120, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 85, 3)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, 85, 3)


def test_drops_all_but_one(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "a b c d e f")],
                                 "doc_id bigint, text string")
    assert sorted(map(str, [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()])) \
        == ["1", "3", "None"]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    got = near_duplicates.near_duplicates(spark, medium).collect()
    assert sorted(map(tuple, got), key=repr) == expected([tuple(r) for r in docs.collect()], 85, 3)
    assert not all(r.kept for r in got)
