"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal shingle sets are one class from the start. Each class
has 128 minima: bands of five full minima propose candidates, and the two
lowest bits of every minimum, packed into four longs, estimate their
similarity by counting bits, corrected for chance agreement. What passes is
confirmed on the whole sets.

A bucket of alike classes is never expanded into pairs. Its hub is the class
that shares the most buckets with others, such as the text that all others
were copied from. First every class is compared with its closest hub, which
already joins most groups. Only buckets that still hold several components
are looked at again: blocks of their sets are compared as matrices inside a
task, which returns one link for each two components that touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.llm.words import SPACED_FOLDED, Words, hash_words, mix, slices, windows
from ledgerforge.operators.graph import connected_components

MINIMA = 128
BAND_ROWS = 5
BANDS = MINIMA // BAND_ROWS
#: An estimate has a standard error under 0.05; six of them below the limit lose no link.
ESTIMATE_MARGIN = 0.25
#: Classes of a bucket that are compared at once.
BLOCK_CLASSES = 800

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, MINIMA + 1001, dtype=np.uint64))
_SIGNATURES = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bits array<bigint>, bands array<bigint>"


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingle hashes, one after the other, and their counts.

    A text with fewer words than a shingle has all its words as its only one.
    """
    words = hash_words(texts, SPACED_FOLDED)
    hashes, at = windows(words, shingle_words)
    ends = np.searchsorted(at, words.starts)
    sets = []
    for i, n in enumerate(words.counts):
        if 0 < n < shingle_words:
            a = words.starts[i]
            sets.append(windows(Words(words.hashes[a:a + n], words.counts[i:i + 1]), int(n))[0])
        else:
            sets.append(np.unique(hashes[ends[i]:ends[i + 1]]))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(x) for x in sets], np.int64)


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, sizes = shingle_sets(part.column("text"), shingle_words)
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            minima = np.zeros((MINIMA, len(sizes)), np.uint64)
            prints = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                for k in range(MINIMA):
                    minima[k, full] = np.minimum.reduceat(mix_fast(shingles, k), starts)
                prints[0, full] = np.add.reduceat(mix(shingles), starts)
                prints[1, full] = np.add.reduceat(mix(shingles ^ _SHIFTS[0]), starts)
            minima = mix(minima)
            low = np.concatenate([np.packbits((minima >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0)
                                  for b in (0, 1)])
            bits = np.ascontiguousarray(low.T).view(np.int64)
            keys = np.zeros((BANDS, len(sizes)), np.uint64)
            for r in range(BAND_ROWS):
                keys = mix(keys + minima[r:BANDS * BAND_ROWS:BAND_ROWS])
            keys = keys + np.arange(BANDS, dtype=np.uint64)[:, None]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in prints),
                 *(pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * x.shape[1], pa.int32()),
                                            pa.array(x.ravel())) for x in (
                     bits, np.ascontiguousarray(keys.T).view(np.int64)))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bits", "bands"])
    return sign


def mix_fast(x: np.ndarray, k: int) -> np.ndarray:
    """The k-th of the hash functions whose minima are kept."""
    return (x ^ _SHIFTS[k]) * _FACTORS[k]


def _sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, sizes = shingle_sets(part.column("text"), shingle_words)
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))],
                names=["id", "shingles"])
    return sets


def _estimate(a: str, b: str) -> Column:
    """Similarity from two-bit minima: the share that agrees, less what chance explains."""
    x, y = F.col(a), F.col(b)
    differ = sum(F.bit_count((x[i].bitwiseXOR(y[i])).bitwiseOR(x[i + 2].bitwiseXOR(y[i + 2])))
                 for i in range(2))
    return (1 - differ / F.lit(MINIMA) - 0.25) / 0.75


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs (src, dst), those whose whole sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
            .join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src"))
    common = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("src", "dst")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of some sets of hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, column[-1] + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - at] = 1
        total += held @ held.T
    return total


def _touching(percent: int):
    """In two blocks of a bucket, one confirmed link for each two components that have any."""
    def touching(group: pa.Table) -> pa.Table:
        ids, labels = (group.column(x).to_numpy() for x in ("id", "lab"))
        sets = [x.values.to_numpy() for x in group.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        common = common_counts(sets)
        near = 100 * common >= percent * (sizes[:, None] + sizes - common)
        x, y = np.nonzero(near & (labels[:, None] < labels))
        _, first = np.unique(np.column_stack([labels[x], labels[y]]), axis=0, return_index=True)
        return pa.table([ids[x[first]], ids[y[first]]], names=["src", "dst"])
    return touching


def near_duplicate_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar, directly or in steps.

    Returns a row per input row of (doc_id, text): ``n_shingles``, the size
    of its set; ``component_id``, the smallest doc_id of its group; and
    ``kept``, true for that document. Texts without words are alone, and so
    are rows without a doc_id, which have no component and are kept. Rows
    that share a doc_id are judged each by its own text.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures(shingle_words), _SIGNATURES),
                    "minhash")
    prints = ["print_a", "print_b", "n_shingles"]
    classes = stored(signed.filter("doc_id is not null and n_shingles > 0").groupBy(*prints)
                     .agg(F.min(F.struct("doc_id", "bits", "bands")).alias("first"))
                     .select(*prints, "first.*").withColumnRenamed("doc_id", "id"), "minhash-classes")

    spread = classes.select("id", F.explode("bands").alias("band"))
    shared = stored(spread.join(spread.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"),
                    "minhash-shared")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = (shared.join(company, "id").groupBy("band")
            .agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub")))
    buckets = stored(shared.select("band", "id").join(hubs, "band"), "minhash-buckets")
    limit = percent / 100 - ESTIMATE_MARGIN
    bits = classes.select("id", "bits")

    def estimated(pairs: DataFrame) -> DataFrame:
        return (pairs.join(bits.toDF("src", "src_bits"), "src").join(bits.toDF("dst", "dst_bits"), "dst")
                .withColumn("estimate", _estimate("src_bits", "dst_bits"))
                .filter(F.col("estimate") >= limit).select("src", "dst", "estimate"))

    members = buckets.select("id").distinct()
    sets = stored(docs.select("doc_id", "text").join(members.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>"), "shingle-sets")

    stars = buckets.filter("hub != id").select(F.col("hub").alias("src"), F.col("id").alias("dst")).distinct()
    closest = (estimated(stars).groupBy("dst")
               .agg(F.max_by("src", F.struct("estimate", -F.col("src"))).alias("src")).select("src", "dst"))
    links = stored(_confirmed(closest, sets, percent), "near-links")
    groups = stored(connected_components(members.withColumnRenamed("id", "v"), links), "near-groups")

    placed = stored(buckets.select("band", "id").join(groups.toDF("id", "lab"), "id"), "placed-classes")
    # bands that gather the same classes need one look only
    mixed = (placed.groupBy("band").agg(F.min("lab").alias("low"), F.max("lab").alias("high"),
                                        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
             .filter("low < high").dropDuplicates(["n", "members"])
             .select("band", F.ceil(F.col("n") / BLOCK_CLASSES).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (placed.join(mixed, "band").withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "id", "lab", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b")))
    more = stored(paired.join(sets, "id").groupBy("band", "a", "b")
                  .applyInArrow(_touching(percent), "src bigint, dst bigint"), "near-links")
    groups = connected_components(groups.select("v"), links.unionByName(more))

    named = (classes.select(*prints, "id").join(groups.toDF("id", "lab"), "id", "left")
             .select(*prints, F.coalesce("lab", "id").alias("component_id")))
    return (signed.select("doc_id", *prints).join(named, prints, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    Rows without a doc_id, and texts that are NULL or hold no word, stay.
    """
    dropped = near_duplicate_groups(docs, percent, shingle_words).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of texts that share 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85, shingle_words=3)
