"""Substring dedup on the corpus's de Bruijn graph of words.

Every run of ``EDGE_WORDS`` consecutive words is an edge between its first
and its last words. Three steps find the passages that an earlier document
(one with a smaller id) has too:

1. Edges are bucketed by compact prints. Each repeated edge gets the place
   where it stands first, and neighbours whose first places are neighbours
   too form a piece. A slice of the input settles what it can by itself, so
   a passage that a third of all documents repeat sends one entry per slice
   to its bucket, not one per document.
2. Pieces become paths: all pieces of two documents with the same offset
   between them meet in one shuffle, and those that touch compact.
3. Joins fetch the words at each path's source coordinates, in blocks, so
   that a much-quoted source answers once for each block. Only words that
   the source really has there go.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.llm.words import SPACED, hash_words, mix, slices, windows

EDGE_WORDS = 13
INNER_WORDS = 5
#: Edges in one bucket, on average; the number of buckets follows the text.
BUCKET_EDGES = 500_000
#: Words of a source that are read and sent together.
BLOCK_WORDS = 64
_BYTES_PER_WORD = 5
_PRINT_BYTES = 7
_SLICE_BYTES = 6 << 20
#: A second hash of words, independent of the one that edges are made of.
_CHECKED = np.where(SPACED == 0, SPACED, mix(SPACED) | np.uint64(1))

_EDGES = ("bucket int, doc_ids array<bigint>, starts array<int>, sizes array<int>, "
          "sources array<bigint>, source_starts array<int>, prints binary")
_PIECES = "doc_id bigint, start int, edges int, source bigint, source_start int"
_BLOCKS = "source bigint, block int, variant bigint, checks binary"
_KEPT = ("doc_id bigint, text string, n_words bigint, n_removed bigint, "
         "spans array<struct<start:int,words:int,source:bigint>>")


def _edge_prints(words, edge_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per edge: its hash, bits that choose its bucket, and its first word.

    The bucket follows the edge's smallest inner run of words. Neighbouring
    edges mostly share it, so a document sends few buckets its edges.
    """
    prints, at = windows(words, edge_words)
    inner = min(INNER_WORDS, edge_words)
    smallest = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    hashes, inner_at = windows(words, inner, seed=1)
    smallest[inner_at] = hashes
    width, wanted = 1, edge_words - inner + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest[:-step] = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return prints, mix(smallest[at]), at


def _pack(prints: np.ndarray) -> bytes:
    cut = (prints >> np.uint64(8)).astype("<u8")
    return np.ascontiguousarray(cut.view(np.uint8).reshape(-1, 8)[:, :_PRINT_BYTES]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // _PRINT_BYTES, 8), np.uint8)
    out[:, :_PRINT_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _PRINT_BYTES)
    return out.view("<u8").ravel()


def _first_places(prints: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each edge the smallest document that has it, and where.

    The k-th time that a document has an edge is paired with the k-th time
    that the first document has it, so copies with repeats inside pair up
    in one piece.
    """
    if len(prints) == 0:
        return docs, at
    order = np.lexsort((at, docs, prints))
    p, d = prints[order], docs[order]
    new_print = np.append(True, p[1:] != p[:-1])
    new_doc = new_print | np.append(True, d[1:] != d[:-1])
    begins, place = np.flatnonzero(new_print), np.arange(len(p))
    first = begins[np.cumsum(new_print) - 1]
    times = place - np.flatnonzero(new_doc)[np.cumsum(new_doc) - 1]
    in_first = np.add.reduceat((d == d[first]).astype(np.int64), begins)[np.cumsum(new_print) - 1]
    paired = order[first + np.minimum(times, in_first - 1)]
    source, source_at = np.empty_like(docs), np.empty_like(at)
    source[order], source_at[order] = docs[paired], at[paired]
    return source, source_at


def _runs(*steady: np.ndarray, rising: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run in which ``steady`` stay and ``rising`` grow by one."""
    n = len(rising[0])
    new = np.ones(n, bool)
    if n:
        new[1:] = np.any([x[1:] != x[:-1] for x in steady] + [x[1:] - x[:-1] != 1 for x in rising], axis=0)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, n))


def _lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, kind))


def _edges(edge_words: int, buckets: int):
    """Bucket rows of edges whose source is open, and rows of pieces already found."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE_BYTES):
            ids = part.column("doc_id").to_numpy()
            words = hash_words(part.column("text"), SPACED)
            prints, spread, at = _edge_prints(words, edge_words)
            if len(at) == 0:
                continue
            owners = words.owners[at]
            docs, place = ids[owners], at - words.starts[owners]
            source, source_at = _first_places(prints, docs, place)

            done = np.flatnonzero(source < docs)
            first, sizes = _runs(owners[done], source[done], rising=(place[done], source_at[done]))
            found = done[first]
            # pieces need no bucket: any spreads them
            yield _bucket_rows(np.array([-1 - int(mix(prints[:1])[0] % np.uint64(buckets))]),
                               np.array([0, len(found)]), docs[found], place[found], sizes,
                               source[found], source_at[found], prints[:0], np.array([0, 0]))

            still = np.flatnonzero(source == docs)
            bucket = (spread[still] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            still, bucket = still[order], bucket[order]
            first, sizes = _runs(bucket, owners[still], rising=(place[still],))
            names, begins = np.unique(bucket, return_index=True)
            ends = np.append(begins, len(bucket))
            none = np.zeros(0, np.int64)
            yield _bucket_rows(names, np.searchsorted(first, ends), docs[still[first]], place[still[first]], sizes,
                               none, none, prints[still], ends * _PRINT_BYTES)
    return edges


def _bucket_rows(names, ends, docs, starts, sizes, sources, source_starts, prints, print_ends) -> pa.RecordBatch:
    source_ends = ends if len(sources) else ends * 0
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int32()), _lists(ends, docs, pa.int64()), _lists(ends, starts, pa.int32()),
         _lists(ends, sizes, pa.int32()), _lists(source_ends, sources, pa.int64()),
         _lists(source_ends, source_starts, pa.int32()),
         pa.BinaryArray.from_buffers(pa.binary(), len(names), [
             None, pa.py_buffer(print_ends.astype(np.int32).tobytes()), pa.py_buffer(_pack(prints))])],
        names=["bucket", "doc_ids", "starts", "sizes", "sources", "source_starts", "prints"])


def _pieces(group: pa.Table) -> pa.Table:
    """Of one bucket, the pieces of documents that a smaller document has too."""
    docs, starts, sizes, sources, source_starts = (
        group.column(x).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        for x in ("doc_ids", "starts", "sizes", "sources", "source_starts"))
    if group.column("bucket")[0].as_py() >= 0:
        prints = _unpack(b"".join(group.column("prints").to_pylist()))
        run = np.repeat(np.arange(len(sizes)), sizes)
        docs = docs[run]
        place = starts[run] + np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]
        source, source_at = _first_places(prints, docs, place)
        later = np.flatnonzero(source < docs)
        first, sizes = _runs(docs[later], source[later], rising=(place[later], source_at[later]))
        found = later[first]
        docs, starts, sources, source_starts = docs[found], place[found], source[found], source_at[found]
    return pa.table([pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()),
                     pa.array(sources, pa.int64()), pa.array(source_starts, pa.int32())],
                    names=["doc_id", "start", "edges", "source", "source_start"])


def compact_paths(pieces: DataFrame, edge_words: int = EDGE_WORDS) -> DataFrame:
    """Compact pieces that touch or overlap at the same offset between two documents.

    Returns doc_id, start, words, source and source_start of each path.
    """
    offset = pieces.withColumn("shift", F.col("source_start") - F.col("start"))
    line = Window.partitionBy("doc_id", "source", "shift").orderBy("start", "edges")
    before = F.max(F.col("start") + F.col("edges")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= before, 0).otherwise(1)
    return (offset.withColumn("begins", begins).withColumn("path", F.sum("begins").over(line))
            .groupBy("doc_id", "source", "shift", "path")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("edges")).alias("end"))
            .select("doc_id", "start", (F.col("end") - F.col("start") + edge_words - 1).alias("words"),
                    "source", (F.col("start") + F.col("shift")).alias("source_start")))


def _word_checks(texts: pa.Array):
    """One byte of each word's second hash."""
    words = hash_words(texts, _CHECKED)
    return (words.hashes >> np.uint64(56)).astype(np.uint8), words.starts


def _source_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The asked-for blocks of each source. ``variant`` tells texts with one doc_id apart."""
    for part in slices(batches, "text"):
        checks, starts = _word_checks(part.column("text"))
        rows = []
        for i, (source, text, blocks) in enumerate(zip(*(part.column(x).to_pylist()
                                                         for x in ("doc_id", "text", "blocks")))):
            own, variant = checks[starts[i]:starts[i + 1]], zlib.crc32(text.encode())
            rows += [(source, b, variant, own[b * BLOCK_WORDS:(b + 1) * BLOCK_WORDS].tobytes()) for b in blocks]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
            names=["source", "block", "variant", "checks"])


def _confirmed(own: np.ndarray, answers: list[dict], edge_words: int) -> list[tuple[int, int, int]]:
    """(first word, words, source) of all runs that a document shares with its sources."""
    def path(x):
        return x["start"], x["source"], x["source_start"], x["words"], x["variant"]

    out = set()
    for (start, source, source_start, words, _), blocks in groupby(sorted(
            answers, key=lambda x: (*path(x), x["block"])), path):
        theirs = np.frombuffer(b"".join({x["block"]: x["checks"] for x in blocks}.values()), np.uint8)
        theirs = theirs[source_start % BLOCK_WORDS:][:words]
        mine = own[start:start + len(theirs)]
        differ = np.flatnonzero(mine != theirs[:len(mine)])
        borders = np.concatenate([[-1], differ, [len(mine)]])
        for a, b in zip(borders[:-1] + 1, borders[1:]):
            if b - a >= edge_words:
                out.add((start + int(a), int(b - a), source))
    return sorted(out)


def _remove(edge_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            checks, starts = _word_checks(part.column("text"))
            kept, n_removed, spans = [], [], []
            for i, (text, answers) in enumerate(zip(part.column("text").to_pylist(),
                                                    part.column("answers").to_pylist())):
                pieces = (text or "").encode().split()
                found = _confirmed(checks[starts[i]:starts[i + 1]], answers, edge_words) if answers else []
                if found:
                    keep = np.ones(len(pieces), bool)
                    for start, size, _ in found:
                        keep[start:start + size] = False
                    pieces = [pieces[k] for k in np.flatnonzero(keep)]
                kept.append(b" ".join(pieces))
                n_removed.append(int(starts[i + 1] - starts[i]) - len(pieces))
                spans.append([{"start": a, "words": n, "source": s} for a, n, s in found])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(starts), pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()),
                                                     ("source", pa.int64())])))],
                names=["doc_id", "text", "n_words", "n_removed", "spans"])
    return remove


def remove_repeated_spans(docs: DataFrame, edge_words: int = EDGE_WORDS) -> DataFrame:
    """Take out of each document the passages that a document with a smaller id has too.

    ``docs`` has doc_id and text. A passage is any run of at least
    ``edge_words`` words; all runs are judged on the texts as given.
    Returns a row per input row: the kept words joined by single spaces,
    how many words there were and went, and the removed paths with a
    smaller document that has them. NULL texts have no words. Rows without a
    doc_id keep all words; rows that share a doc_id don't count as copies
    of each other.
    """
    texts = docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // _BYTES_PER_WORD // BUCKET_EDGES
    pieces = (texts.filter("doc_id is not null and text is not null")
              .mapInArrow(_edges(edge_words, buckets), _EDGES)
              .groupBy("bucket").applyInArrow(_pieces, _PIECES))
    last = F.col("source_start") + F.col("words") - 1
    asked = stored(compact_paths(pieces, edge_words), "repeated_paths").withColumn("block", F.explode(F.sequence(
        (F.col("source_start") / BLOCK_WORDS).cast("int"), (last / BLOCK_WORDS).cast("int"))))
    wanted = (asked.select("source", "block").distinct().groupBy(F.col("source").alias("doc_id"))
              .agg(F.collect_list("block").alias("blocks")))
    # both joins read one shuffle of the texts: they must ask for the same rows
    named = texts.filter("doc_id is not null")
    blocks = named.join(wanted, "doc_id").filter("text is not null").mapInArrow(_source_blocks, _BLOCKS)
    answers = (asked.join(blocks, ["source", "block"]).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "words", "source", "source_start", "variant", "block", "checks")).alias("answers")))
    unnamed = texts.filter("doc_id is null").withColumn("answers", F.lit(None).cast(answers.schema["answers"].dataType))
    return named.join(answers, "doc_id", "left").unionByName(unnamed).mapInArrow(_remove(edge_words), _KEPT)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once repeated passages are gone, as a digest."""
    kept = remove_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")
