"""Vector search against all products, and token files against the tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import cover_tree, huffman, token_files


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "PIECE_ROWS", 100)
    draw = np.random.default_rng(2)
    centres = draw.integers(-90, 90, (12, 6))
    vectors = [(i, (centres[i % 12] + draw.integers(-4, 5, 6)).tolist()) for i in range(700)]
    vectors += [(1000, vectors[0][1]), (1001, vectors[0][1]), (1001, vectors[0][1]), (1002, None), (None, [1] * 6), (1003, [1, 2])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>").withColumn("is_query", F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in cover_tree.nearest_by_product(table, 5).collect()}
    fit = dict((i, np.array(v)) for i, v in vectors if i is not None and v and len(v) == 6)
    want = {}
    for q in (i for i in fit if i % 20 == 0):
        best = sorted((-int(v @ fit[q]), i) for i, v in fit.items() if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert found == want
    assert cover_tree.nearest_by_product(table.limit(0), 5).count() == 0


def test_no_bound_is_below_a_negative_product():
    assert cover_tree.best_score(100.0, 0.0, 100.0, 0.0, -10_000.0) >= -10_000


def test_products_beyond_floating_point_are_exact():
    a = np.array([[2**30 + 1, 3]], np.int64)
    assert cover_tree._scores(a, a)[0, 0] == (2**30 + 1) ** 2 + 9


@pytest.mark.parametrize("counts", [[], [0, 5], [1, 1], [2**i for i in range(40)], [1] * 300 + [10**6]])
def test_codes_are_short_and_read_back(counts):
    lengths = huffman.code_lengths(np.array(counts, np.int64), 12)
    used = lengths[lengths > 0].astype(float)
    assert len(used) == np.count_nonzero(counts) and (2.0**-used).sum() <= 1 and lengths.max(initial=0) <= 12
    if len(used):
        ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000)
        book = huffman.Codebook(lengths)
        assert (book.decode(*book.encode(ids), len(ids)) == ids).all()


def test_unlimited_codes_are_as_short_as_can_be():
    lengths = huffman.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 20)
    assert (lengths * [5, 9, 12, 13, 16, 45]).sum() == 224


def test_token_files_give_back_all_ids(spark, odd_docs, odd_rows, no_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = [(200, "W̊ İ <|ENDOFTEXT|> <|endoftext|> it's 12 THE end", "en", "a")]
    docs = odd_docs.union(spark.createDataFrame([(*extra[0], 1, "x", 1, "k", 0)], odd_docs.schema))
    tokens = docs.select("doc_id", token_files.token_ids(F.col("text"), path, 1).alias("ids"))
    token_files.write_token_files(tokens, str(tmp_path / "a"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r["start"])
    plain, at, want = Tokenizer.from_file(path), 0, []
    for i, text, _, _ in odd_rows + extra:
        want.append((i, (*plain.encode(text or "", add_special_tokens=False).ids, 1)))
    got = [(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    for r, (_, ids) in zip(found, got, strict=True):
        assert r["start"] == at
        at += len(ids)
    order = [i for i, _ in got]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    token_files.write_token_files(no_docs.select("doc_id", F.lit(b"").alias("ids")), str(tmp_path / "b"))
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_a_full_memory_keeps_repeated_words_and_changes_no_ids(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    often = "the day's été, naïve?! straße x2 don't the. Łódź 'tis we'll&& ﬁn é 1,000 ... co-op ǅ İx"
    for i in range(30):
        texts = [f"{often} new{i} word{i}'s {chr(97 + i % 26)}{i}$$ é{i}", f"{often.upper()} <|endoftext|>{i}", None]
        assert [ids.tolist() for ids in encoder.encode(texts)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert len(encoder.places) < 90
    assert b"the" in encoder.places and b"new1" not in encoder.places
