"""Token counts of a sentencepiece BPE vocabulary by merging whole arrays.

Texts are cut where no piece can reach across: before a run of spaces and
around line ends. The distinct parts that a task has not counted yet lie in
one ragged array of symbols. Each step finds every part's best pair and
merges it in all parts at once; when no part has a pair left, its surviving
symbols are its tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.merge_automaton import tokenizer_path
from ledgerforge.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
#: A part starts with its spaces; line ends stand alone.
PART_PATTERN = rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
_REMEMBERED = 1_000_000
_NO_RANK = np.iinfo(np.int32).max


@dataclass
class PairTable:
    """Which two symbols merge into which piece, and in what order."""

    letters: np.ndarray
    keys: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    #: Ranks whose merges cannot open a better or equal pair; all places may merge in one step.
    at_once: np.ndarray


def load_pairs(path: str) -> PairTable:
    """Read a sentencepiece BPE model that falls back to bytes and changes no text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if "".join(model.encode("ﬁ  x ", out_type=str)) != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}" \
            or len(model.encode("\n")) != 2:
        raise ValueError(f"{path} normalizes texts or has no byte fallback")
    scores = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if any(re.search(rf"[^{SPACE}]{SPACE}|\n", piece) for piece in scores):
        raise ValueError(f"{path} has pieces that reach across words")
    order = {s: k for k, s in enumerate(sorted({s for _, s in scores.values()}, reverse=True))}
    shared = Counter(order[s] for _, s in scores.values())
    letters = np.full(0x110000, -1, np.int32)
    at_once = np.array([shared[k] == 1 for k in range(len(order))])
    rows = []
    for piece, (i, score) in scores.items():
        if len(piece) == 1:
            letters[ord(piece)] = i
        rank = order[score]
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            if left in scores and right in scores:
                rows.append((scores[left][0] << 32 | scores[right][0], i, rank))
                for part in (left, right):
                    if len(part) > 1 and order[scores[part][1]] >= rank:
                        at_once[order[scores[part][1]]] = False
    keys, merged, ranks = np.array(sorted(rows), np.int64).T
    return PairTable(letters, keys, merged.astype(np.int32), ranks.astype(np.int32), at_once)


def count_parts(parts: list[str], table: PairTable) -> np.ndarray:
    """Tokens of each part."""
    counts = np.zeros(len(parts), np.int64)
    points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    ids = table.letters[points].astype(np.int64)
    owner = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
    weight = np.where(ids >= 0, 1, 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF))
    while len(ids):
        key = ids[:-1] << 32 | np.maximum(ids[1:], 0)
        slot = np.minimum(np.searchsorted(table.keys, key), len(table.keys) - 1)
        fits = (owner[:-1] == owner[1:]) & (ids[:-1] >= 0) & (ids[1:] >= 0) & (table.keys[slot] == key)
        rank = np.where(fits, table.ranks[slot], _NO_RANK).astype(np.int64)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(ids)))
        first = np.minimum.reduceat(np.append(rank, _NO_RANK) << 32 | np.arange(len(ids)), starts)
        best, place = first >> 32, first & 0xFFFFFFFF
        open_ = best < _NO_RANK
        if not open_.all():
            closed = np.repeat(~open_, sizes)
            np.add.at(counts, owner[closed], weight[closed])
        together = open_ & table.at_once[np.minimum(best, len(table.at_once) - 1)]
        chosen = np.append(fits & (rank == np.repeat(np.where(together, best, -1), sizes)[:-1]), False)
        at = np.flatnonzero(chosen)
        if len(at):
            # of overlapping places, as in a run of one letter, every second one merges
            run = np.cumsum(np.append(True, np.diff(at) != 1)) - 1
            at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        at = np.concatenate([at, place[open_ & ~together]])
        ids[at] = table.merged[slot[at]]
        keep = np.repeat(open_, sizes)
        keep[at + 1] = False
        ids, owner, weight = ids[keep], owner[keep], weight[keep]
    return counts


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Number of tokens of each text of (doc_id, text), and its bytes; a NULL text has none.

    Each input row gives one row, whatever its doc_id.
    """
    table = docs.sparkSession.sparkContext.broadcast(load_pairs(path or tokenizer_path(MODEL_FILE)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        split = re.compile(PART_PATTERN).findall
        for part in slices(batches, "text"):
            texts = [x and split(SPACE + x.replace(" ", SPACE)) or [] for x in part.column("text").to_pylist()]
            if len(known) > _REMEMBERED:
                known.clear()
            if new := list({word for words in texts for word in words if word not in known}):
                known.update(zip(new, count_parts(new, table.value).tolist()))
            sizes = [len(x.encode()) if x else 0 for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
