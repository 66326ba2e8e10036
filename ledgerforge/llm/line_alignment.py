"""Line dedup by aligning documents that share lines.

Each shortest run of lines that holds enough text points from every document
that has it to the first one, so a run in n documents gives n - 1 pairs at
most, and each common block leads to documents that hold all of its lines.
A pair is aligned by these runs like a patience diff: runs that both have
anchor the alignment in the longest order that both keep. What is aligned is
deleted from the later document, and the rest is aligned again, so blocks
that moved go as well. The first document with a block always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.llm.words import LINES, hash_words, mix, slices

#: Characters that a common block must hold to go; short lines alone are no copies.
BLOCK_CHARS = 80
_STEP = 0xD1342543DE82EF95
_LINES = "doc_id bigint, print bigint, lines array<bigint>, chars array<int>, runs array<bigint>"


def _anchors(a: list, b: list) -> list[tuple[int, int]]:
    """Places of lines unique in both, in the longest increasing order."""
    once_a, once_b = ({x for x, n in Counter(s).items() if n == 1} for s in (a, b))
    where = {x: i for i, x in enumerate(a) if x in once_a and x in once_b}
    tops, ends, before = [], [], {}
    for j, x in enumerate(b):
        if (i := where.get(x)) is not None:
            k = bisect_left(tops, i)
            before[i, j] = ends[k - 1] if k else None
            tops[k:k + 1], ends[k:k + 1] = [i], [(i, j)]
    out, at = [], ends[-1] if ends else None
    while at:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """(line of a, line of b) for all lines that a patience diff of the two matches."""
    matched, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        found = [(a0 + i, b0 + j) for i, j in _anchors(a[a0:a1], b[b0:b1])]
        matched += found
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *found], [*found, (a1, b1)]) if found else ():
            if i + 1 < k and j + 1 < m:
                open_.append((i + 1, k, j + 1, m))
    return sorted(matched)


def shortest_runs(lines: np.ndarray, chars: np.ndarray, starts: np.ndarray,
                  least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of the shortest runs with ``least`` characters from and up to each line.

    ``starts`` parts the lines into texts; no run spans two. Any longer run
    of lines is covered by the shortest ones within it.
    """
    n, least = len(lines), max(least, 1)
    at, sizes = np.arange(n), np.diff(starts)
    total = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + least)
    firsts = np.searchsorted(total, total[1:] - least, side="right") - 1
    ahead, back = ends <= np.repeat(starts[1:], sizes), firsts >= np.repeat(starts[:-1], sizes)
    first, end = np.divmod(np.unique(np.concatenate([at[ahead] * (n + 1) + ends[ahead],
                                                     firsts[back] * (n + 1) + at[back] + 1])), n + 1)
    power, inverse = (np.cumprod(np.full(n, x, np.uint64)) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * power)])
    return mix((sums[end] - sums[first]) * inverse[first]), first, end


def aligned_runs(a: list, b: list) -> set:
    """All values that some alignment of what is left of both lists matches, one alignment after the other."""
    a, b, found = list(dict.fromkeys(a)), list(dict.fromkeys(b)), set()
    while matched := {a[i] for i, _ in align(a, b)}:
        found |= matched
        # turned round, so that blocks in opposite order take few alignments too
        a, b = [x for x in a if x not in matched], [x for x in b if x not in matched][::-1]
    return found


def common_blocks(a: list, b: list, chars: list[int], least: int) -> list[int]:
    """Lines of b in blocks of neighbours that a has too and that hold ``least`` characters or more."""
    size = dict(zip(b, chars))
    (held, _, _), (runs, first, end) = (
        shortest_runs(np.array(x, np.int64).view(np.uint64), np.array([size.get(y, least) for y in x], np.int64),
                      np.array([0, len(x)]), least) for x in (a, b))
    shared = np.isin(runs, np.array([*aligned_runs(held.tolist(), runs.tolist())], np.uint64))
    edges = np.zeros(len(b) + 1, np.int64)
    np.add.at(edges, first[shared], 1)
    np.add.at(edges, end[shared], -1)
    return np.flatnonzero(np.cumsum(edges)[:-1] > 0).tolist()


def _line_rows(least: int):
    def line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = hash_words(part.column("text"), LINES)
            chars = np.array([len(x) for t in part.column("text").to_pylist() for x in (t or "").split("\n") if x],
                             np.int32)
            runs, first, _ = shortest_runs(lines.hashes, chars, lines.starts, least)
            ends, run_ends = (pa.array(x.astype(np.int32)) for x in (lines.starts, np.searchsorted(first, lines.starts)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("print"),
                 pa.ListArray.from_arrays(ends, pa.array(lines.hashes.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(chars)),
                 pa.ListArray.from_arrays(run_ends, pa.array(runs.view(np.int64)))],
                names=["doc_id", "print", "lines", "chars", "runs"])
    return line_rows


def _aligned(least: int):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, lines, chars = (batch.column(x).to_pylist() for x in ("source_lines", "lines", "chars"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("print"),
                 pa.array([common_blocks(*x, least) for x in zip(sources, lines, chars)], pa.list_(pa.int32()))],
                names=["doc_id", "print", "gone"])
    return aligned


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild the texts without the lines that go; empty lines stay."""
    at = None
    for part in slices(batches, "text"):
        at = part.schema.get_field_index("text")
        texts, n_lines, n_removed = part.column("text").to_pylist(), [], []
        for i, gone in enumerate(part.column("gone").to_pylist()):
            lines = (texts[i] or "").split("\n")
            full = [k for k, x in enumerate(lines) if x]
            drop = {full[k] for some in gone or () for k in some}
            if drop:
                texts[i] = "\n".join(x for k, x in enumerate(lines) if k not in drop)
            n_lines.append(len(full))
            n_removed.append(len(drop))
        columns = [c for k, c in enumerate(part.columns) if part.schema.names[k] != "gone"]
        names = [n for n in part.schema.names if n != "gone"]
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())],
                                         names=[*names, "n_lines", "n_removed"])


def _edited(docs: DataFrame, least: int) -> DataFrame:
    """doc_id, edited text and line counts, with the other columns of ``docs`` in ``rest``."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*others) if others else F.lit(0)
    keyed = docs.select(rest.alias("rest"), "doc_id", F.xxhash64("text").alias("print"), "text")
    lines = stored(keyed.filter("doc_id is not null and text is not null").select("doc_id", "print", "text")
                   .mapInArrow(_line_rows(least), _LINES).dropDuplicates(["doc_id", "print"]), "lines")
    each = lines.select("doc_id", "print", F.explode(F.array_distinct("runs")).alias("run"))
    firsts = (each.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
              .filter("source < last").select("run", "source"))
    pairs = each.join(firsts, "run").filter("source < doc_id").select("doc_id", "print", "source").distinct()
    sources = lines.select(F.col("doc_id").alias("source"), F.col("lines").alias("source_lines"))
    gone = (pairs.join(lines.drop("runs"), ["doc_id", "print"]).join(sources, "source")
            .select("doc_id", "print", "source_lines", "lines", "chars")
            .mapInArrow(_aligned(least), "doc_id bigint, print bigint, gone array<int>").filter("size(gone) > 0")
            .groupBy("doc_id", "print").agg(F.collect_set("gone").alias("gone")))
    joined = keyed.join(gone, ["doc_id", "print"], "left").select("rest", "doc_id", "text", "gone")
    schema = joined.drop("gone").withColumns({c: F.lit(0).cast("bigint") for c in ("n_lines", "n_removed")}).schema
    return joined.mapInArrow(_without, schema)


def remove_common_blocks(docs: DataFrame, least: int = BLOCK_CHARS) -> DataFrame:
    """Delete from each (doc_id, text) the line blocks that it shares with an earlier document.

    Earlier means a smaller doc_id. Returns a row per input row with the
    remaining text, the number of lines that held anything and how many of
    them went. A NULL text stays NULL. Rows without a doc_id stay whole and
    are no one's source; rows that share a doc_id don't change each other.
    """
    return _edited(docs, least).drop("rest")


def drop_common_blocks(docs: DataFrame, least: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with all its columns and without shared blocks; ``n_chars`` follows the text.

    Documents of which only white space is left were copies and go.
    """
    edited = _edited(docs, least).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S"))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars")) \
        if "n_chars" in docs.columns else None
    return edited.select(*[
        F.col(c) if c in ("doc_id", "text") else length.cast(dict(docs.dtypes)[c]).alias(c) if c == "n_chars"
        else F.col("rest").getField(c).alias(c) for c in docs.columns])


def shared_line_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the line blocks that an earlier document has."""
    return remove_common_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"))
