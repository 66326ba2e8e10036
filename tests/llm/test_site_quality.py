"""Held-out accuracy of the text models, and the pull of sites towards their parents."""

import pytest
from pyspark.sql import functions as F

from ledgerforge.llm import site_quality


def test_held_out_accuracy(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("doc_id") % 4 == 0
    truth = labels.filter(held).select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    scores = site_quality.score_documents(docs, labels.filter(~held)).join(truth, "doc_id").collect()
    assert len(scores) > 60 and sum(r.keep == r.good for r in scores) / len(scores) >= 0.9


def test_sparse_sites_follow_their_parent(spark):
    rows = [(f"host{h}", s, 4.0 if k % 10 < 6 + h % 2 else -4.0)
            for h in range(20) for s in "ab" for k in range(200)]
    rows += [("big", "a", -4.0)] * 4000 + [("tiny", "a", -4.0), ("big", "b", 4.0)]
    evidence = spark.createDataFrame(rows, "host string, section string, good double")
    sites = site_quality.site_posteriors(evidence).collect()
    rate, whole = {(r.host, r.section): r.rate for r in sites}, sites[0].whole
    assert rate["big", "a"] < 0.05 and 0.5 < rate["host0", "a"] < 0.7
    assert abs(rate["tiny", "a"] - whole) < abs(rate["tiny", "a"] - 0.018)
    assert rate["big", "b"] < 0.5


def test_documents_take_the_rates_of_their_sites(spark, medium):
    rows = site_quality.document_quality(spark, medium).collect()
    docs = {r.doc_id: (r.source, r.lang) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    seen, whole = {}, [r.text_quality for r in rows if r.text_quality is not None]
    for r in rows:
        if r.text_quality is not None:
            for site in (docs[r.doc_id], docs[r.doc_id][:1], ()):
                seen.setdefault(site, []).append(r.text_quality)

    def shrunk(sites, parent):
        """Rates by hand: each site counts some documents of its parent, as many as the spread of the rates asks for."""
        n = {s: len(seen[s]) for s in sites}
        raw = {s: sum(seen[s]) / n[s] for s in sites}
        spread = sum(n[s] * (raw[s] - parent(s)) ** 2 for s in sites) - sum(parent(s) * (1 - parent(s)) for s in sites)
        scale = sum(n[s] * parent(s) * (1 - parent(s)) for s in sites) / sum(n.values())
        k = min(max(scale / max(spread / sum(n.values()), 1e-6) - 1, 1.0), 1e6)
        return {s: (raw[s] * n[s] + k * parent(s)) / (n[s] + k) for s in sites}

    hosts = shrunk([s for s in seen if len(s) == 1], lambda s: sum(whole) / len(whole))
    sections = shrunk([s for s in seen if len(s) == 2], lambda s: hosts[s[:1]])
    assert all(abs(r.site_quality - sections[docs[r.doc_id]]) < 1e-6 for r in rows if r.text_quality is not None)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1), (None, "a b", "s", None, 1), (2, "", "s", "en", 1),
                                  (2, "some words", None, "en", 1), (2, "some words", None, "en", 1)],
                                 "doc_id bigint, text string, source string, lang string, good int")
    labels = spark.createDataFrame([(2, 1, 0), (None, 1, 0), (9, 0, 1), (2, None, 0)],
                                   "doc_id bigint, quality int, toxic int")
    rows = site_quality.score_documents(docs, labels).collect()
    assert len(rows) == 5 and all(not r.keep for r in rows if r.text_quality is None)
    assert site_quality.score_documents(docs, labels.limit(0)).count() == 5
    assert site_quality.score_documents(docs.limit(0), labels).count() == 0
    assert {r.doc_id for r in site_quality.drop_low_quality(docs, labels).collect()} == {None}


@pytest.mark.parametrize("limit", [1, 50])
def test_sample_is_bounded(spark, small, limit):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    assert site_quality.fit_text_models(docs, labels, limit).shape == (2, (1 << site_quality.FEATURE_BITS) + 1)
