"""Benchmark decontamination with a positional inverted index of the corpus.

The index is cut by document: each row is a segment that holds, for some
hundred kilobytes of texts, every term's sorted list of positions. Segments are
written once to the shared folder and can be searched again for other test
sets. A search reads segments one by one. For each test phrase it takes the
positions of the phrase's rarest term in that segment, shifts them to the
phrase's start and intersects them with the lists of the other terms, from
rare to common. No posting is shuffled, and a passage that a third of all
documents share costs each segment the same.

Test items travel to the executors in blocks of bounded size; however many
items there are, all are searched. Each block is searched by tasks of its
own, which hold no other block, and only matches are shuffled to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.llm.words import ALPHANUMERIC, hash_words, slices

PHRASE_WORDS = 10
NEAR_WORDS = 20
#: Free positions between the texts of a segment; no match can span them.
GAP = 64
BLOCK_WORDS = 250_000
PART_WORDS = 4096
SEGMENT_BYTES = 1 << 18
#: Bytes of segments that a task holds when it writes or reads the index.
BLOCK_BYTES = 8 << 20
#: Places of phrases, and items of texts, that a task looks at together.
CHUNK = 1 << 17

INDEX_SCHEMA = ("segment bigint, doc_ids array<bigint>, n_words array<bigint>, terms binary, starts binary, "
                "positions binary")
_INDEX_ARROW = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("n_words", pa.list_(pa.int64())), ("terms", pa.binary()), ("starts", pa.binary()),
                          ("positions", pa.binary())])
_FOUND_SCHEMA = "segment bigint, text int, kind string, found array<bigint>"
_FOUND_ARROW = pa.schema([("segment", pa.int64()), ("text", pa.int32()), ("kind", pa.string()),
                          ("found", pa.list_(pa.int64()))])


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of (doc_id, text); a NULL text is indexed as having no words."""
    return docs.select("doc_id", "text").mapInArrow(_segments, INDEX_SCHEMA)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 33
    for number, part in enumerate(slices(batches, "text", SEGMENT_BYTES)):
        words = hash_words(part.column("text"), ALPHANUMERIC)
        places = np.arange(len(words.hashes)) + words.owners * GAP
        order = np.argsort(words.hashes, kind="stable")
        terms, starts = np.unique(words.hashes[order], return_index=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + number]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([words.counts.tolist()], pa.list_(pa.int64())),
             pa.array([terms.tobytes()]), pa.array([starts.astype(np.uint32).tobytes()]),
             pa.array([places[order].astype(np.uint32).tobytes()])], schema=_INDEX_ARROW)


@dataclass
class Phrases:
    """Distinct phrases of some test items.

    ``words`` has a row of places in ``terms`` for each phrase, padded to equal
    length. Phrases of the same items share a set: ``items[set_starts[s]:set_starts[s + 1]]``
    are the places in ``item_ids`` of the items of set ``s``.
    """

    terms: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    sets: np.ndarray
    set_starts: np.ndarray
    items: np.ndarray
    item_ids: np.ndarray


def _item_parts(phrase_words: int):
    """Cut long items into overlapping parts, so that no row grows with an item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hash_words(part.column("text"), ALPHANUMERIC)
            ids, parts = [], []
            for item, a, b in zip(part.column("item_id").to_pylist(), words.starts, words.starts[1:]):
                for at in range(a, max(b - phrase_words + 1, a + (b > a)), PART_WORDS):
                    ids.append(item)
                    parts.append(words.hashes[at:min(b, at + PART_WORDS + phrase_words - 1)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.list_(pa.int64()))], ["item_id", "words"])
    return cut


def _phrases(rows: list, phrase_words: int) -> Phrases:
    terms, lengths, items = [], [], []
    for row in rows:
        words = np.array(row.words, np.int64).view(np.uint64)
        size = min(phrase_words, len(words))
        found = np.lib.stride_tricks.sliding_window_view(words, size)
        terms.append(np.pad(found, ((0, 0), (0, phrase_words - size))))
        lengths.append(np.full(len(found), size))
        items.append(np.full(len(found), row.item_id, np.int64))
    table = np.column_stack([np.concatenate(terms), np.concatenate(lengths).astype(np.uint64)])
    distinct, of = np.unique(table, axis=0, return_inverse=True)
    item_ids, item = np.unique(np.concatenate(items), return_inverse=True)
    phrase, item = np.divmod(np.unique(of.ravel() * len(item_ids) + item), len(item_ids))
    owners = np.split(item, np.searchsorted(phrase, np.arange(1, len(distinct))))
    sets: dict[bytes, int] = {}
    set_of = np.array([sets.setdefault(x.tobytes(), len(sets)) for x in owners])
    names, words = np.unique(distinct[:, :-1], return_inverse=True)
    return Phrases(names, words.reshape(len(distinct), phrase_words), distinct[:, -1].astype(np.int64), set_of,
                   np.cumsum([0, *(len(x) // item.itemsize for x in sets)]),
                   np.frombuffer(b"".join(sets), item.dtype), item_ids)


def phrase_blocks(spark: SparkSession, items: DataFrame, phrase_words: int = PHRASE_WORDS,
                  block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """The items' phrases in blocks of about ``block_words``, each sent to the executors."""
    parts = stored(items.filter("item_id is not null").select("item_id", "text")
                   .mapInArrow(_item_parts(phrase_words), "item_id bigint, words array<bigint>").distinct(),
                   "test-phrases")
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    count = -(-total // block_words)
    blocks = []
    for k in range(count):
        rows = parts.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(count)) == k).collect()
        if rows:
            blocks.append(spark.sparkContext.broadcast(_phrases(rows, phrase_words)))
    return blocks


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of each run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _occurrences(phrases: Phrases, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray,
                 near_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Exact occurrences (phrase, start) and close ones (phrase, place) in a segment, some phrases at a time."""
    sizes = np.diff(np.append(starts, len(positions)))
    known = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    known = np.where(terms[known] == phrases.terms, known, -1)
    used = np.arange(phrases.words.shape[1]) < phrases.lengths[:, None]
    alive = np.flatnonzero(((known[phrases.words] >= 0) | ~used).all(axis=1))
    at, used = known[phrases.words[alive]], used[alive]
    by_rarity = np.argsort(np.where(used, sizes[at], np.iinfo(np.int64).max), axis=1, kind="stable")
    keys = (np.repeat(np.arange(len(terms)), sizes) << 32) | positions
    rarest = at[np.arange(len(at)), by_rarity[:, 0]] if len(at) else np.zeros(0, np.int64)
    chunk = np.cumsum(sizes[rarest]) // CHUNK
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(chunk)) + 1):
        owner = np.repeat(some, sizes[rarest[some]])
        place = positions[_ragged(starts[rarest[some]], sizes[rarest[some]])]
        exact, begin = owner, place - by_rarity[owner, 0]
        close, center = owner, place
        for k in range(1, phrases.words.shape[1]):
            offset = by_rarity[exact, k]
            wanted = (at[exact, offset] << 32) | np.maximum(begin + offset, 0)
            found = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            keep = (found & (begin >= 0)) | ~used[exact, offset]
            exact, begin = exact[keep], begin[keep]

            offset = by_rarity[close, k]
            term = at[close, offset] << 32
            after = np.searchsorted(keys, term | center)
            ahead = keys[np.minimum(after, len(keys) - 1)]
            behind = keys[np.maximum(after - 1, 0)]
            keep = (((ahead >= (term | center)) & (ahead <= (term | (center + near_words))))
                    | ((behind >= (term | np.maximum(center - near_words, 0))) & (behind <= (term | center)))
                    | ~used[close, offset])
            close, center = close[keep], center[keep]
        yield alive[exact], begin, alive[close], center


def _lists(segment: int, kind: str, texts: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per text with its values; ``texts`` is sorted."""
    names, starts = np.unique(texts, return_index=True)
    found = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)), pa.int32()), pa.array(values, pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array([segment] * len(names), pa.int64()), pa.array(names, pa.int32()),
         pa.array([kind] * len(names), pa.string()), found], schema=_FOUND_ARROW)


def _match(block: Broadcast, near_words: int):
    """Words hit and items found, exactly or close by, in the texts of each segment."""
    def items(segment: int, kind: str, found: list[np.ndarray], phrases: Phrases) -> Iterator[pa.RecordBatch]:
        sets = len(phrases.set_starts) - 1
        texts, of = np.divmod(np.unique(np.concatenate(found)), sets)
        sizes = np.diff(phrases.set_starts)[of]
        for some in np.split(np.arange(len(of)), np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1):
            item = phrases.items[_ragged(phrases.set_starts[of[some]], sizes[some])]
            count = len(phrases.item_ids)
            text, item = np.divmod(np.unique(np.repeat(texts[some], sizes[some]) * count + item), count)
            yield _lists(segment, kind, text, phrases.item_ids[item])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        sets = len(phrases.set_starts) - 1
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            positions = np.frombuffer(row.column("positions")[0].as_py(), np.uint32).astype(np.int64)
            if not len(positions):
                continue
            segment, counts = row.column("segment")[0].as_py(), row.column("n_words")[0].values.to_numpy()
            texts = np.cumsum(counts + GAP) - counts - GAP
            edges = np.zeros(texts[-1] + counts[-1] + GAP + 1, np.int64)
            whole, near = [], []
            for exact, begin, close, center in _occurrences(
                    phrases, np.frombuffer(row.column("terms")[0].as_py(), np.uint64),
                    np.frombuffer(row.column("starts")[0].as_py(), np.uint32).astype(np.int64),
                    positions, near_words):
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + phrases.lengths[exact], -1)
                for into, phrase, place in ((whole, exact, begin), (near, close, center)):
                    into.append(np.unique((np.searchsorted(texts, place, side="right") - 1) * sets
                                          + phrases.sets[phrase]))
            hit = np.flatnonzero(np.cumsum(edges) > 0)
            owner = np.searchsorted(texts, hit, side="right") - 1
            yield _lists(segment, "word", owner, hit - texts[owner])
            yield from items(segment, "exact", whole, phrases)
            yield from items(segment, "near", near, phrases)
    return match


def search_index(index: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS,
                 near_words: int = NEAR_WORDS) -> DataFrame:
    """Match test items (item_id, text) against an index; one row per indexed text.

    A phrase is ``phrase_words`` consecutive words of an item, or all words
    of a shorter item. ``n_hit`` counts the text's words inside any exact
    occurrence, ``item_ids`` lists the items with one, ``near_item_ids``
    those with a phrase whose words all lie within ``near_words`` of its
    rarest word, in any order. Items without an id, text or words match
    nothing; repeated items count once; texts with the same doc_id, or
    none, get a row each.
    """
    if near_words >= GAP or phrase_words >= GAP:
        raise ValueError(f"phrases and distances must be shorter than {GAP} words")
    spark = index.sparkSession
    found = spark.createDataFrame([], _FOUND_SCHEMA)
    for block in phrase_blocks(spark, items, phrase_words):
        found = found.unionByName(index.drop("doc_ids").mapInArrow(_match(block, near_words), _FOUND_SCHEMA))

    def values(kind: str):
        return F.array_distinct(F.flatten(F.collect_list(F.when(F.col("kind") == kind, F.col("found")))))

    found = found.groupBy("segment", "text").agg(
        F.size(values("word")).cast("bigint").alias("n_hit"), F.array_sort(values("exact")).alias("item_ids"),
        F.array_sort(values("near")).alias("near_item_ids"))
    none = F.array().cast("array<bigint>")
    return (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("text", "doc"))
            .join(found, ["segment", "text"], "left")
            .select("doc.doc_ids", "doc.n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"),
                    F.coalesce("near_item_ids", none).alias("near_item_ids"))
            .withColumnRenamed("doc_ids", "doc_id"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Index ``docs``, keep the index in the shared folder and search it for ``items``."""
    return search_index(stored(build_index(docs), "phrase-index", BLOCK_BYTES), items)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a phrase of a test item.

    Rows without a doc_id or a text stay.
    """
    found = (find_contamination(docs, items).filter("n_hit > 0 and doc_id is not null")
             .select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how much of it repeats benchmark items and which ones."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "item_ids", "near_item_ids")
