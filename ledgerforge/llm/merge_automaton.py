"""Byte-level BPE as a deterministic automaton over tokens.

A state is the token read last, and an arc says which token may follow. At
first any byte may follow any other. Each merge (left, right) adds one
gadget: the arc from left to right goes; the merged token inherits the arcs
into left and the arcs out of right. What remains after the last merge
accepts exactly the token sequences that applying the merges in order
produces, so a word has one path through the table, and that is its
encoding. Decoding emits the bytes on the path's arcs.

States with the same arcs out, and tokens with the same arcs in, share a row
or column; the finished table takes a few megabytes whatever the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.words import slices

#: How the byte-level tokenizers split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKENIZER_FILE = "byte_bpe_50k.json"
_SPACES = [c.encode() for c in regex.findall(r"\s", "".join(map(chr, range(0xD800))))]
#: White space that may end within a character. Only in words of white space does a space follow anything.
_WHITE = regex.compile(b"(?:%b)*(?:%b)?" % (
    b"|".join(map(regex.escape, _SPACES)),
    b"|".join(sorted({regex.escape(c[:k]) for c in _SPACES for k in range(1, len(c))}, key=len, reverse=True))))
#: Encoded words that a task remembers; common words cost one lookup.
_REMEMBERED = 400_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """The vocabulary files write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class MergeAutomaton:
    """Table of allowed arcs, and the vocabulary it is over."""

    labels: list[bytes]
    specials: dict[str, int]
    row_of: list[int]
    column_of: list[int]
    table: bytes
    width: int

    @cached_property
    def arcs(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at each place of a word, with their lengths."""
        found = ahocorasick.Automaton()
        special = set(self.specials.values())
        for token, label in enumerate(self.labels):
            if label and token not in special:
                found.add_word(label.decode("latin-1"), (token, len(label)))
        found.make_automaton()
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The word's only path: at each place, the one token that may follow what lies before it."""
        row_of, column_of, table, width = self.row_of, self.column_of, self.table, self.width
        last = [-1] * (len(word) + 1)
        for at, (token, size) in self.arcs.iter(word.decode("latin-1")):
            if last[at + 1] >= 0:
                continue
            if start := at + 1 - size:
                column = column_of[token]
                if column < 0 or not table[row_of[last[start]] * width + (column >> 3)] >> (column & 7) & 1:
                    continue
            last[at + 1] = token
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(self.labels[last[end]])
        return path[::-1]


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its class, and one row of each class."""
    seen: dict[bytes, int] = {}
    of = np.array([seen.setdefault(row.tobytes(), len(seen)) for row in rows], np.int64)
    return of, rows[np.unique(of, return_index=True)[1]]


def _transposed(bits: np.ndarray, count: int) -> np.ndarray:
    """Columns of a packed bit table as packed rows, some at a time to save memory."""
    return np.concatenate([
        np.packbits(np.unpackbits(bits[:, k:k + 64], axis=1, bitorder="little").T, axis=1, bitorder="little")
        for k in range(0, bits.shape[1], 64)])[:count]


def compile_merges(labels: list[bytes], merges: list[tuple[int, int, int]], specials: dict[str, int]) -> MergeAutomaton:
    """Build the automaton from (left, right, merged) token ids in order of their rank.

    Words that hold more than white space have a space at their start only,
    so tokens that start with a space and hold more than white space are
    never second and get no column.
    """
    made = {merged for _, _, merged in merges}
    if len(made) != len(merges):
        raise ValueError("each merge must make a token of its own")
    order = [i for i in range(len(labels)) if i not in made and i not in specials.values()]
    order += [merged for _, _, merged in merges]
    state = {token: k for k, token in enumerate(order)}
    inner = [t for t in order if not labels[t].startswith(b" ") or _WHITE.fullmatch(labels[t])]
    column = [-1] * len(order)
    for k, token in enumerate(inner):
        column[state[token]] = k

    bit = [np.uint8(1 << k) for k in range(8)]
    off = [np.uint8(255 - (1 << k)) for k in range(8)]
    shift = [np.uint8(k) for k in range(8)]
    arcs = np.zeros((len(order), (len(inner) + 7) // 8), np.uint8)
    size = len(order) - len(merges)
    for k in (column[s] for s in range(size)):
        arcs[:size, k >> 3] |= bit[k & 7]
    for left, right, merged in merges:
        a, b, c = state[left], state[right], state[merged]
        into_a, into_b, into_c = column[a], column[b], column[c]
        arcs[c] = arcs[b]
        again = into_c >= 0 and arcs[b, into_a >> 3] & bit[into_a & 7]
        if into_b >= 0:
            arcs[a, into_b >> 3] &= off[into_b & 7]
        if into_c >= 0:
            arcs[:c, into_c >> 3] |= (arcs[:c, into_a >> 3] >> shift[into_a & 7] & bit[0]) << shift[into_c & 7]
            if again:
                arcs[c, into_c >> 3] |= bit[into_c & 7]

    row_class, rows = _classes(arcs)
    del arcs
    column_class, columns = _classes(_transposed(rows, len(inner)))
    table = _transposed(columns, len(rows))
    row_of, column_of = [0] * len(labels), [-1] * len(labels)
    for token, s in state.items():
        row_of[token] = int(row_class[s])
        column_of[token] = int(column_class[column[s]]) if column[s] >= 0 else -1
    return MergeAutomaton(labels, specials, row_of, column_of, table.tobytes(), table.shape[1])


@lru_cache(maxsize=4)
def load_automaton(path: str) -> MergeAutomaton:
    """Compile a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    vocab, byte = spec["model"]["vocab"], _byte_of_letter()
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [b""] * (1 + max(*vocab.values(), *specials.values(), 0))
    for text, i in vocab.items():
        labels[i] = bytes(byte[c] for c in text)
    for text, i in specials.items():
        labels[i] = text.encode()
    pairs = [x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]]
    return compile_merges(labels, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], specials)


def encode_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode (doc_id, text) to ``n_tokens`` and ``token_ids``, little-endian 32-bit ids in one binary.

    A NULL text has no tokens. Special strings inside a text become their
    special token. Each input row gives one row, whatever its doc_id.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(load_automaton(path or tokenizer_path(TOKENIZER_FILE)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = automaton.value

        class Known(dict):
            def __missing__(self, word: str) -> bytes:
                packed = np.array(table.encode_word(word.encode()), "<u4").tobytes()
                if len(self) >= _REMEMBERED:
                    self.clear()
                self[word] = packed
                return packed

        known, words = Known(), regex.compile(WORD_PATTERN)
        special = {text: np.array([i], "<u4").tobytes() for text, i in table.specials.items()}
        cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        def ids(text: str) -> bytes:
            if cut is None or not any(s in text for s in special):
                return b"".join(map(known.__getitem__, words.findall(text)))
            return b"".join(special[x] if k % 2 else b"".join(map(known.__getitem__, words.findall(x)))
                            for k, x in enumerate(cut.split(text)))

        for part in slices(batches, "text"):
            packed = [ids(x or "") for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in packed], pa.int64()),
                 pa.array(packed, pa.binary())], names=["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, token_ids binary")


def decode_tokens(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Turn ``token_ids`` of ``encode_tokens`` back into ``text``; the other columns stay."""
    labels = tokens.sparkSession.sparkContext.broadcast(load_automaton(path or tokenizer_path(TOKENIZER_FILE)).labels)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = labels.value.__getitem__
        for part in slices(batches, "token_ids"):
            texts = [b"".join(map(label, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for x in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, "text"])

    return tokens.mapInArrow(decode, tokens.select("*", F.lit("").alias("text")).schema)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of each document."""
    tokens = encode_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return decode_tokens(tokens).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
