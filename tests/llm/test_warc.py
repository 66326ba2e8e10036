"""Archives: exact round trip, revisits, rolling, and equal files from other partitions."""

import hashlib
from pathlib import Path

from ledgerforge.llm import warc

LONG = "<p>é</p>" * 40
PAGES = [(5, "http://a.example/ü?q=1 2", LONG), (3, None, LONG), (9, "http://b.example", LONG), (1, "x", "short"),
         (2, "x\r\ny", "short"), (4, "u", None), (6, "u", ""), (None, "n", LONG), (7, "u", "\r\n\r\n" * 50),
         (7, "v", LONG), (8, "w", "z" * 300_000), (9, "http://b.example", LONG)]


def expected(pages):
    first = {}
    for i, _, html in pages:
        if i is not None and html and len(html.encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    out = []
    for i, url, html in pages:
        data = (html or "").encode()
        to = first.get(html) if first.get(html) != i else None
        out.append((i, url, "response" if to is None else "revisit", to, len(data), hashlib.sha256(data).hexdigest(),
                    data if to is None else None))
    return sorted(out, key=repr)


def rows(df):
    return sorted([(*r[:-1], None if r[-1] is None else bytes(r[-1])) for r in df.collect()], key=repr)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, payload string")
    warc.write_archives(pages, f"file://{tmp_path}/a")
    assert rows(warc.read_archives(spark, f"file://{tmp_path}/a")) == expected(PAGES)


def test_same_files_from_any_partitions(spark, tmp_path, small, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_PAGES", 20)
    pages = spark.read.parquet(f"{small}/pages.parquet")
    manifests = []
    for k, parts in enumerate((1, 7)):
        folder = tmp_path / str(k)
        manifest = warc.write_archives(pages.repartition(parts), f"file://{folder}", file_bytes=20_000)
        manifests.append(sorted(map(tuple, manifest.collect())))
        found = {p.name: hashlib.sha256(p.read_bytes()).hexdigest() for p in Path(folder).glob("*.warc.gz")}
        assert found == {m[1]: m[4] for m in manifests[-1]}
        assert not list(Path(folder).glob(".*.warc.gz.*"))
    assert manifests[0] == manifests[1]
    assert len({m[0] for m in manifests[0]}) > 2 and len(manifests[0]) > len({m[0] for m in manifests[0]})


def test_files_outside_the_manifest_do_not_count(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/a")
    (tmp_path / "a" / "pages-00099-0000.warc.gz").write_bytes(b"left by a lost task")
    assert warc.read_archives(spark, f"file://{tmp_path}/a").count() == len(PAGES)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/a")
    assert warc.read_archives(spark, f"file://{tmp_path}/a").count() == 0


def test_pages(spark, small):
    pages = [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html").collect()]
    got = warc.page_archive(spark, small).select("page_id", "url", "record_type", "refers_to", "payload_bytes",
                                                  "payload_digest").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([r[:-1] for r in expected(pages)], key=repr)
