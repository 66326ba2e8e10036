"""Web pages as WARC archives: a deterministic sharded writer, and a reader.

Records are sorted by page id and cut into shards of equally many pages; a
task writes its shards one after the other and starts a new file when the
compressed size reaches the limit. The same pages give the same files, byte
for byte, whatever the cluster. A file gets its name only when it is
complete, and the manifest, written last, lists the files that count; what
a lost task left behind is in no manifest.

A payload that an earlier page has already is stored once: later records
are revisits that name the first page.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.storage import stored
from ledgerforge.operators.keys import assign_dense_keys
from ledgerforge.session import work_path

#: Payloads below this stay whole, as a revisit record would be as large.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 64 << 20
SHARD_PAGES = 2_000
MOST_SHARDS = 10_000
RECORD_DATE = "2000-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

_MANIFEST = "shard int, file string, records bigint, bytes bigint, sha256 string"
_RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{page_id} {digest}')}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own, with all headers made anew."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(refers_to, digest)}
    # the page ids and the url as given, for readers that want the table back
    fields["Page"] = json.dumps({"id": page_id, "url": url, "refers_to": refers_to})
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _ShardFile:
    """A file under a temporary name until it is closed."""

    def __init__(self, folder: str, shard: int, number: int):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"pages-{shard:05d}-{number:04d}.warc.gz"
        self.path, self.temporary = f"{path}/{self.name}", f"{path}/.{self.name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, member: bytes) -> None:
        self.out.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return {"shard": self.shard, "file": self.name, "records": self.records, "bytes": self.bytes,
                "sha256": self.digest.hexdigest()}


def _write_shards(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, number = [], None, 0
        page, firsts = object(), {}
        for row in (r for b in batches for r in _rows(b)):
            if row["page_id"] != page:
                page, firsts = row["page_id"], {}
            if row["payload"] is None:
                firsts[row["digest"]] = row["refers_to"]
                continue
            if current and (row["shard"] != current.shard or current.bytes >= file_bytes):
                number = number + 1 if row["shard"] == current.shard else 0
                done.append(current.commit())
                current = None
            current = current or _ShardFile(folder, row["shard"], number)
            digest = hashlib.sha256(row["payload"]).hexdigest()
            current.add(encode_record(page, row["url"], row["payload"], digest, firsts.get(digest), date))
        if current:
            done.append(current.commit())
        names = ["shard", "file", "records", "bytes", "sha256"]
        kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in done], k) for n, k in zip(names, kinds)], names)
    return write


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows one by one, so that only one payload is copied at a time."""
    for i in range(batch.num_rows):
        yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = RECORD_DATE) -> DataFrame:
    """Write (page_id, url, html) as WARC files under ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES``, those
    with the smallest page_id are responses and the others revisits. A NULL
    html is an empty payload; pages without a page_id come first and are
    never referred to unless nothing else has their payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    ids = pages.select("page_id").distinct()
    step = max(SHARD_PAGES, -(-ids.count() // MOST_SHARDS))
    edges = np.array(sorted(r[0] for r in assign_dense_keys(ids.filter("page_id is not null"), ["page_id"], "k", 0)
                            .filter((F.col("k") > 0) & (F.col("k") % step == 0)).select("page_id").collect()), np.int64)

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        known = page_id.notna().to_numpy()
        out = np.zeros(len(page_id), np.int32)
        out[known] = np.searchsorted(edges, page_id[known].to_numpy(np.int64), side="right")
        return pd.Series(out)

    digests = stored(pages.filter(F.length("payload") >= LEAST_SHARED_BYTES)
                     .select("page_id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1 and refers_to is not null").select("digest", "refers_to"))
    revisits = digests.join(firsts, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()
    none = F.lit(None)
    # a page's revisit notes sort before its record, so the payloads are shuffled only once
    records = (revisits.select("page_id", none.cast("string").alias("url"), none.cast("binary").alias("payload"),
                               "digest", "refers_to")
               .unionByName(pages.select("page_id", "url", "payload", none.cast("string").alias("digest"),
                                         none.cast("bigint").alias("refers_to")))
               .withColumn("shard", shard("page_id")))
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    written = (records.repartition(len(edges) + 1, "shard")
               .sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", "payload")
               .mapInArrow(_write_shards(folder, file_bytes, date), _MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed files of an archive folder."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    packed, unpacker, parts = b"", zlib.decompressobj(31), []
    while packed or (packed := stream.read(1 << 20)):
        parts.append(unpacker.decompress(packed))
        packed = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def decode_record(member: bytes) -> dict:
    """The page of one record; its digests must fit its content."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if (f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]
            or whole and hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = json.loads(fields["Page"])
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    return {"page_id": page["id"], "url": page["url"], "record_type": fields["WARC-Type"],
            "refers_to": page["refers_to"], "payload_bytes": size, "payload_digest": digest,
            "payload": payload if whole else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the files in the manifest; ``payload`` is NULL for revisits, or if not asked for."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in map(decode_record, _members(stream)):
                    rows.append(record if payloads else record | {"payload": None})
                    size += len(rows[-1]["payload"] or b"") + 300
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = read_manifest(spark, folder).select("file")
    return files.repartition(max(1, min(files.count(), 10_000)), "file").mapInArrow(read, _RECORD)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold."""
    folder = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
