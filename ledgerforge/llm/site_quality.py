"""Quality of documents from their text and from the site they come from.

Two linear classifiers read a text: one for quality, one for abuse. Their
evidence is then weighed with what the site is like. A host's rate of good
documents is drawn towards the global rate, and the rate of a section of the
host (a path, or here a language) towards its host's, as if some
pseudo-documents of the parent had been seen there too. How many follows
from how much sites differ, so a host with three documents says little and
one with a million speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.llm.words import ALPHANUMERIC, SIGNS, hash_words, mix, slices, text_buffers

#: Labelled documents that a fit reads at most; they are chosen by a hash of their id.
SAMPLE_DOCUMENTS = 10_000
#: Chance of abuse from which a document goes; the model errs towards too low ones.
MAX_TOXICITY = 0.2
FEATURE_BITS = 20
STEM_BYTES = 5
_SHAPE_BINS = 24
#: Upper-case letters, digits, and signs other than full stop and comma.
_SHAPES = [np.isin(np.arange(256), x) for x in (
    range(65, 91), range(48, 58), [c for c in [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
                                   if c not in b".,"])]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text: words, their stems, runs of signs, and shares.

    The shares are of certain characters and of words that the text repeats.
    """
    words, stems = (hash_words(texts, ALPHANUMERIC, n) for n in (None, STEM_BYTES))
    signs = hash_words(texts, SIGNS)
    data, offsets = text_buffers(texts)
    size = np.maximum(np.diff(offsets), 1)
    order = np.lexsort((words.hashes, words.owners))
    again = np.append(False, np.diff(words.hashes[order]) == 0) & np.append(False, np.diff(words.owners) == 0)
    shares = [np.bincount(words.owners, again[:len(words.hashes)], len(size)) / np.maximum(words.counts, 1) / 2]
    for member in _SHAPES:
        total = np.concatenate([[0], np.cumsum(member[data])])
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    shapes = [mix(np.minimum(share * 48, _SHAPE_BINS - 1).astype(np.uint64) + np.uint64(100 * (k + 1)))
              for k, share in enumerate(shares)]
    owners = np.concatenate([words.owners, words.owners, signs.owners, *[np.arange(len(size))] * len(shapes)])
    hashes = np.concatenate([words.hashes, mix(stems.hashes + np.uint64(1)), mix(signs.hashes + np.uint64(2)),
                             *shapes]) >> np.uint64(64 - FEATURE_BITS)
    pairs = np.unique(owners.astype(np.int64) << FEATURE_BITS | hashes.astype(np.int64))
    return pairs & ((1 << FEATURE_BITS) - 1), np.bincount(pairs >> FEATURE_BITS, minlength=len(size))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found, counts = features(part.column("text"))
        ends = np.append(0, np.cumsum(counts)) * 4
        yield pa.RecordBatch.from_arrays(
            [part.column("good"), part.column("toxic"), pa.BinaryArray.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32).tobytes()),
                                           pa.py_buffer(found.astype("<i4").tobytes())])],
            names=["good", "toxic", "features"])


def fit_logistic(found: np.ndarray, counts: np.ndarray, target: np.ndarray, rounds: int = 200,
                 shrink: float = 0.1, deviations: float = 5.0) -> np.ndarray:
    """Weights of the hashed features, the last one the intercept, by adaptive gradient steps.

    Only features count whose documents differ from all documents by at
    least so many standard ``deviations``; the many others would add noise.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    rate = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    seen = np.bincount(found, minlength=1 << FEATURE_BITS)
    surplus = np.bincount(found, target[owner], 1 << FEATURE_BITS) - rate * seen
    telling = np.abs(surplus) >= deviations * np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
    owner, column = owner[telling[found]], (np.cumsum(telling) - 1)[found[telling[found]]]
    names = np.flatnonzero(telling)
    weights, speed = np.zeros(len(names)), np.full(len(names), 1e-6)
    bias, bias_speed = np.log(rate / (1 - rate)), 1e-6
    for _ in range(rounds):
        margin = bias + np.bincount(owner, weights[column], len(counts))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.bincount(column, error[owner], len(names)) + shrink * weights
        speed += slope ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        bias_speed += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(bias_speed)
    out = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    out[names], out[-1] = weights, bias
    return out


def fit_text_models(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Weights for quality and for abuse from at most ``limit`` labelled documents.

    Labels without an id or a value, and ids that no document has, are not
    used; of documents that share an id, one text is. Without any labels all
    evidence is neutral.
    """
    chosen = (labels.filter("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "good", "toxic").agg(F.min("text").alias("text")).select("good", "toxic", "text")
            .mapInArrow(_feature_rows, "good int, toxic int, features binary").collect())
    if not rows:
        return np.zeros((2, (1 << FEATURE_BITS) + 1), np.float32)
    found = [np.frombuffer(r.features, "<i4") for r in rows]
    counts = np.array([len(x) for x in found])
    return np.stack([fit_logistic(np.concatenate(found), counts, np.array([r[k] for r in rows], np.float64))
                     for k in ("good", "toxic")])


def text_evidence(docs: DataFrame, models: np.ndarray, host: str, section: str) -> DataFrame:
    """Log-odds of quality and of abuse for each text, with its site; NULL for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, toxic = shared.value
        for part in slices(batches, "text"):
            found, counts = features(part.column("text"))
            empty = hash_words(part.column("text"), ALPHANUMERIC).counts == 0
            starts = np.cumsum(counts) - counts
            odds = [np.add.reduceat(w[found].astype(np.float64), starts) + w[-1] for w in (good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), part.column("section"),
                 *(pa.array(x, mask=empty) for x in odds)], names=["doc_id", "host", "section", "good", "toxic"])

    return docs.select("doc_id", F.col(host).cast("string").alias("host"),
                       F.col(section).cast("string").alias("section"), "text").mapInArrow(
        score, "doc_id bigint, host string, section string, good double, toxic double")


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _pseudo_documents(sites: DataFrame) -> float:
    """How many documents of the parent count at each site, from the spread of the sites' rates.

    Sites whose rates differ by no more than their sizes explain are one
    population, and their parent then counts a great deal.
    """
    m, n = F.col("parent"), F.col("n")
    seen = sites.agg(F.sum(n * (F.col("total") / n - m) ** 2).alias("spread"), F.sum(m * (1 - m)).alias("noise"),
                     F.sum(n * m * (1 - m)).alias("scale"), F.sum("n").alias("n")).first()
    if not seen.n or not seen.scale:
        return 1.0
    between = max((seen.spread - seen.noise) / seen.n, 1e-6)
    return float(np.clip(seen.scale / seen.n / between - 1, 1.0, 1e6))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """Shrunk rate of good documents for each (host, section), and the global rate."""
    p = 1 / (1 + F.exp(-F.col("good")))
    sections = (evidence.filter("good is not null").groupBy("host", "section")
                .agg(F.count("*").alias("n"), F.sum(p).alias("total")))
    sections = stored(sections, "sections")
    whole = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = (sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
             .withColumn("parent", F.lit(whole)))
    k = _pseudo_documents(hosts)
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("total") + k * whole) / (F.col("n") + k)).alias("parent"))
    sections = sections.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    k = _pseudo_documents(sections)
    return sections.select("host", "section", ((F.col("total") + k * F.col("parent")) / (F.col("n") + k)).alias("rate"),
                           F.lit(whole).alias("whole"))


def score_documents(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang",
                    limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Judge each document by its text and its site.

    Returns doc_id, ``text_quality`` (from the text alone), ``site_quality``
    (the shrunk rate of its section), ``quality`` (both together),
    ``toxicity``, and ``keep``: quality is likely and abuse is not. A NULL
    host or section is a site of its own. Texts without words have no
    quality and are not kept. Each input row gives one row.
    """
    evidence = stored(text_evidence(docs, fit_text_models(docs, labels, limit), host, section), "text-evidence")
    sites = site_posteriors(evidence).withColumnsRenamed({"host": "of_host", "section": "of_section"})
    both = evidence.join(sites, F.col("host").eqNullSafe(F.col("of_host"))
                         & F.col("section").eqNullSafe(F.col("of_section")), "left")

    def chance(odds: Column) -> Column:
        return 1 / (1 + F.exp(-odds))

    quality = chance(F.col("good") + _odds(F.col("rate")) - _odds(F.col("whole")))
    toxicity = chance(F.col("toxic"))
    return both.select(
        "doc_id", chance(F.col("good")).alias("text_quality"), F.col("rate").alias("site_quality"),
        quality.alias("quality"), toxicity.alias("toxicity"),
        F.coalesce((quality >= 0.5) & (toxicity < MAX_TOXICITY), F.lit(False)).alias("keep"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are likely poor or abusive; rows without a doc_id stay."""
    rejected = score_documents(docs, labels).filter("not keep and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its text and its source."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
