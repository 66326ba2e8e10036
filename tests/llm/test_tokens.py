"""Encoding, decoding and counting against the tokenizer libraries."""

import hashlib
import os
import struct

import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerforge.llm import merge_automaton, token_counts

ODD = [None, "", " ", "   a  b ", "\n\n\tx \r\n", "a<|endoftext|>b <|endoftext|>", "aaaaaaaaaaaaaaa", "it's WE'LL",
       "▁▁a", "\x00b", "naïve 東京 🎉🎉  x", "1234567 3.14", "<s>x</s> <0x41>", "ab" * 700, " " * 70,
       "hello world " * 3000, "-" * 99, "x y", "é"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def pairs():
    return token_counts.load_pairs(merge_automaton.tokenizer_path(token_counts.MODEL_FILE))


def test_tokens_equal_the_library(spark, library):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(ODD)], "doc_id bigint, text string, n_tokens int")
    for row in merge_automaton.decode_tokens(merge_automaton.encode_tokens(docs)).collect():
        want = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == want, ODD[row.doc_id]
        assert row.text == (ODD[row.doc_id] or "") == library.decode(want, skip_special_tokens=False)
    assert merge_automaton.encode_tokens(docs.limit(0)).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from(" \u00a0\u2003\u3000\u1680\u2028\x85\n\tx."), max_size=30))
@example(" \u00a0" * 3)
def test_mixed_white_space_equals_the_library(library, text):
    table = merge_automaton.load_automaton(merge_automaton.tokenizer_path(merge_automaton.TOKENIZER_FILE))
    words = regex.findall(merge_automaton.WORD_PATTERN, text)
    assert [i for w in words for i in table.encode_word(w.encode())] == library.encode(text).ids


def test_small_merge_lists_give_the_merge_order():
    """Words over two letters, against merging pair by pair."""
    labels = [b"a", b"b", b"ab", b"aa", b"aba", b"aab", b"bb", b"aaaa", b" "]
    merges = [(0, 1, 2), (0, 0, 3), (2, 0, 4), (0, 2, 5), (1, 1, 6), (3, 3, 7)]
    automaton = merge_automaton.compile_merges(labels, merges, {})
    for size in range(1, 11):
        for k in range(2 ** size):
            word = bytes(97 + (k >> i & 1) for i in range(size))
            ids = [x - 97 for x in word]
            while found := [(r, i) for i in range(len(ids) - 1)
                            for r, m in enumerate(merges) if m[:2] == (ids[i], ids[i + 1])]:
                rank, i = min(found)
                ids[i:i + 2] = [merges[rank][2]]
            assert automaton.encode_word(word) == ids, word


def test_documents_round_trip(spark, small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in merge_automaton.token_round_trip(spark, small).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_counts_equal_the_library(spark, small, pieces):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(ODD)], "doc_id bigint, text string, n_bytes int")
    docs = docs.select("doc_id", "text").union(spark.read.parquet(f"{small}/documents.parquet")
                                               .selectExpr("doc_id + 100", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(pieces.encode(texts[row.doc_id])), texts[row.doc_id][:80]
        assert row.n_bytes == len(texts[row.doc_id].encode())
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
    assert token_counts.document_token_counts(spark, small).filter("over_limit").count() \
        == sum(len(pieces.encode(t)) > 4096 for i, t in texts.items() if i >= 100)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeionrst lmébre\n ▁A東🎉"), min_size=1, max_size=60))
def test_merged_arrays_equal_the_library(pieces, pairs, text):
    import re
    parts = re.findall(token_counts.PART_PATTERN, token_counts.SPACE + text.replace(" ", token_counts.SPACE))
    assert token_counts.count_parts(parts, pairs).sum() == len(pieces.encode(text))
