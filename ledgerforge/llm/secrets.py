"""Secret scan of whole texts: known forms, and strings that tokenize badly.

Known forms are assignments to password-like names, cloud access keys and
long hexadecimal runs. What no form describes is found by token efficiency:
a vocabulary learned from text spends few tokens on words and many on random
characters, so a long unbroken string with few characters per token is
likely a key. Words of a path raise the characters per token, so the parts
between separators are tested as well as the whole. Strings of digest length,
UUIDs and plain numbers are known identifiers and are left out of that test.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.merge_automaton import WORD_PATTERN, tokenizer_path
from ledgerforge.llm.words import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words of long-worded languages stay above this, random letters and digits below.
MAX_CHARS_PER_TOKEN = 2.0
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Parts of an unbroken string: the steps of a path, then what signs part in those.
PARTS = (re.compile(r"[^/=]{16,}={0,2}"), re.compile(r"[^+_=-]{16,}={0,2}"))
#: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests, UUIDs, and numbers.
IDENTIFIER = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|"
                        r"[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/+-]+)")

_SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_spans(text: str, tokens_in) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in order; ``tokens_in`` counts a string's tokens."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    # disjoint stretches under a known form, in order
    known = []
    for a, b, _ in sorted(spans):
        if known and a < known[-1][1]:
            known[-1][1] = max(b, known[-1][1])
        else:
            known.append([a, b])
    ends = [b for _, b in known]
    runs = [(*m.span(), 0) for m in UNBROKEN.finditer(text)]
    while runs:
        a, b, depth = runs.pop()
        if IDENTIFIER.fullmatch(text, a, b):
            continue
        at = bisect_right(ends, a)
        if not (at < len(known) and known[at][0] < b) and b - a < MAX_CHARS_PER_TOKEN * tokens_in(text[a:b]):
            spans.append((a, b, 3))
        elif depth < len(PARTS):
            runs += [(*m.span(), depth + 1) for m in PARTS[depth].finditer(text, a, b)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def find_secrets(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``spans`` (start, end, kind) of the secrets in each text of (doc_id, text).

    Positions count characters, the end is exclusive. A NULL text has no
    secrets. Each input row gives one row, whatever its doc_id.
    """
    with open(path or tokenizer_path(RANK_FILE), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        for part in slices(batches, "text"):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in
                      find_spans(x or "", lambda s: len(encoding.encode_ordinary(s)))]
                     for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(kind))],
                                             names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, spans {_SPANS}")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: counts by known form, a digest of those, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    known = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *counts[:3], F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), counts[3])
