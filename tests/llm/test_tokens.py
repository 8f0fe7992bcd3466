"""Packing, the token store and token counts against direct encoding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.attribution import section_tokens
from eventflow.llm.packing import packed_sequences
from eventflow.llm.token_store import compress, expand, expand_block, expansion_lengths, ids_between, read_token_store, write_token_store
from eventflow.llm.tokens import WordIds
from eventflow.llm.tokens import encoded as encoded_words
from eventflow.session import workspace


@pytest.fixture(scope="module")
def encoded(texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def test_pieces_give_every_document_back(docs, encoded, vocabulary, empty, odd_rows):
    pieces = packed_sequences(docs, vocabulary, length=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(documents[p.doc_id]) and p.doc_tokens == len(encoded[p.doc_id])
        documents[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert documents == encoded
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == len(sequences[p.sequence_id])
        sequences[p.sequence_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert all(len(s) <= 256 and len(s) & (len(s) - 1) == 0 for s in sequences.values())
    assert packed_sequences(empty, vocabulary).count() == 0
    assert packed_sequences(odd_rows, vocabulary).select("doc_id").distinct().count() == 3


def test_store_gives_every_document_back(spark, docs, encoded, vocabulary, empty, odd_rows):
    for i, rows in enumerate((docs, empty, odd_rows)):
        write_token_store(rows, f"{workspace(spark, 'store-test')}/{i}", vocabulary, 49_408)
    path = f"{workspace(spark, 'store-test')}/ids"
    write_token_store(docs, path, vocabulary, 49_408)
    start = 0
    for r in read_token_store(spark, path).orderBy("doc_id").collect():
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, encoded[r.doc_id])
        start += r.n_tokens
    block = next(b.asDict() for b in spark.read.parquet(path).collect() if 21 in b.doc_ids)
    assert ids_between(block, block["doc_ids"].index(21), 100, 900).tolist() == encoded[21][100:900]


def test_documents_after_one_with_an_inner_end_id(spark, vocabulary):
    texts = ['{"a":"b"} token = "9233A8"', "the words after it", "and the last words"]
    ids = [[*e.ids, 1] for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert 1 in ids[0][:-1]
    path = f"{workspace(spark, 'store-test')}/inner"
    write_token_store(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path, vocabulary, 49_408)
    for block in (b.asDict() for b in spark.read.parquet(path).collect()):
        for at, doc in enumerate(block["doc_ids"]):
            assert ids_between(block, at, 0, len(ids[doc])).tolist() == ids[doc]


def test_compression_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(2, 9, 50_000), np.full(999, 7), np.array([], np.int64), np.tile([5, 6, 7, 1], 500)):
        symbols, rules = compress(ids, 100)
        assert expand(symbols, rules, 100).tolist() == ids.tolist()
    assert len(symbols) == 1000 and len(rules)


def test_large_and_small_vocabularies_compress_alike():
    ids = np.random.default_rng(2).integers(2, 9, 50_000)
    for base in (100, 1 << 28):
        symbols, rules = compress(ids, base)
        assert expand(symbols, rules, base).tolist() == ids.tolist() and len(symbols) < 25_000
    symbols, rules = compress(ids, 100)
    assert expand_block(symbols, rules, expansion_lengths(rules, 100), 100).tolist() == ids.tolist()


def test_single_words_have_the_ids_of_the_whole_text(vocabulary):
    words = ["straße", "ÿß", "é.", "naïve,", "a÷b", "ÀÉ", "don't", "x,.", ".", "e\u0301", "<|endoftext|>", "<|EndOfText|>", "日本", "7up"]
    texts = [*words, " ".join(words), None]
    whole = Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded_words(vocabulary, texts)] == [[*e.ids, 1] for e in whole]


def test_letters_and_marks_need_only_the_model(vocabulary):
    words, marks = ["mot", "Élan", "GROß", "ÀÖØÞ", "ÿ"], ["$$$", ".%%%", "!!", "<|", "-_-", "`{~"]
    whole = Tokenizer.from_file(vocabulary).encode(" ".join(w + m for w in words for m in marks), add_special_tokens=False)
    encoder = WordIds(vocabulary)
    encoder.encode(" ".join(marks))
    encoder.tokenizer = None
    found = b"".join(encoder.encode(w.replace("GRO", "gro") + m) for w in words for m in marks)
    assert np.frombuffer(found, "<u4").tolist() == whole.ids


def test_line_tokens_add_up(docs, texts, bytes_vocabulary, empty, odd_rows):
    tokenizer = Tokenizer.from_file(bytes_vocabulary)
    total = {r.doc_id: r.n for r in section_tokens(docs, bytes_vocabulary).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert total == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert section_tokens(empty, bytes_vocabulary).count() == 0
    assert section_tokens(odd_rows, bytes_vocabulary).count() == 4


def test_a_crossing_token_goes_to_the_section_with_most_of_it(spark, bytes_vocabulary):
    docs = spark.createDataFrame([(1, "the word", [5, None, 99, 5])], "doc_id long, text string, cuts array<long>")
    rows = section_tokens(docs, bytes_vocabulary, F.col("cuts")).orderBy("section").collect()
    # " word" is one token from 3 to 8; two of its characters lie before the border at 5.
    assert [(r.start, r.end, r.n_tokens, r.n_crossing) for r in rows] == [(0, 5, 1, 0), (5, 8, 1, 1)]
