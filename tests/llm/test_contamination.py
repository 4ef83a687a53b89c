"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import re

from cartlens.llm.phrase_index import contamination, drop_contaminated, find_passages, word_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for a in range(len(w) - n + 1 if w else 0):
            for b in range(len(own) - n + 1):
                if own[b : b + n] == w[a : a + n]:
                    hit |= set(range(b, b + n))
                    ids |= {str(item_id)} - {"None"}
    return len(own), len(hit), sorted(ids)


def test_hits_equal_a_plain_search(spark, odd_docs, odd_rows, no_docs):
    texts = [t for _, t, _, _ in odd_rows if t and 30 < len(words(t)) < 100]
    long_text = next(t for i, t, _, _ in odd_rows if i == 104)
    items = [
        (1, texts[0]), (2, " ".join(words(texts[1])[3:20]).upper()), (3, "w1"), (4, "W2, w3"), (5, " ".join(words(long_text)[500:560])), (6, None),
        (7, "..."), (None, texts[2]), (1, texts[0]), (10, "w5 " * 15), (11, "é"),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination(odd_docs, table).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found), key=str)
    want = []
    for i, text, _, _ in odd_rows:
        n, hit, ids = plain(text, items)
        want.append((i, n, hit, ids, hit > 0 and 20 * hit >= n))
    assert got == sorted(want, key=str)
    clean = drop_contaminated(odd_docs, table)
    assert clean.columns == odd_docs.columns and clean.count() == sum(not w[-1] for w in want)
    assert contamination(no_docs, table).count() == 0
    assert not any(r["contaminated"] for r in contamination(odd_docs, table.limit(0)).collect())


def test_changed_order_is_a_near_match(spark):
    item = " ".join(f"t{i}" for i in range(13))
    swapped = item.replace("t8 t9", "t9 t8")
    docs = spark.createDataFrame([(1, f"a b {item} c"), (2, f"a {swapped} b c"), (3, "t0 t1")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    runs = find_passages(word_index(docs), items, slop=2).collect()
    assert {(r["doc_id"], r["begin"], r["end"], r["kind"]) for r in runs if r["kind"] == "phrase"} == {(1, 2, 15, "phrase")}
    assert {r["doc_id"] for r in runs if r["kind"] == "near"} == {2}
