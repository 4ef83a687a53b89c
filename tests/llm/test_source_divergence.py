"""Divergence of sources against plain loops over all terms."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from cartlens.llm import source_divergence as sd


def plain_divergence(rows, min_docs, top):
    """The same report by counting and pricing term by term."""
    texts = {}
    for _, text, lang, source in rows:
        texts.setdefault((lang or "", source or ""), []).append(
            [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        )
    out = []
    for lang in {g[0] for g in texts}:
        own = {s: [t for d in docs for t in d] for (g, s), docs in texts.items() if g == lang}
        docs = Counter(t for (g, _), ds in texts.items() if g == lang for d in ds for t in set(d))
        kept = {t for t, n in docs.items() if n >= min_docs}

        def shares(terms):
            counts = Counter(t for t in terms if t in kept)
            size = sum(counts.values()) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // size for t in kept}, counts

        everything = shares([t for terms in own.values() for t in terms])[0]
        share = {s: shares(terms) for s, terms in own.items()}
        for s, (p, counts) in share.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), o) for o, (q, _) in share.items() if o != s]
            terms = [((p[t] - everything[t]) ** 2 // (p[t] + everything[t]), t) for t in kept if counts[t] and p[t] > everything[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [1, 3, 1000])
def test_equals_plain_loops_on_odd_rows(odd_docs, odd_rows, min_docs):
    found = sorted(map(tuple, sd.source_divergence(odd_docs, min_docs, 4).collect()))
    assert found == plain_divergence(odd_rows, min_docs, 4)


def test_no_documents(no_docs):
    assert sd.source_divergence(no_docs).count() == 0


def test_letters_only_and_ascii_case(spark):
    # Made-up texts: É keeps its case, digits and signs part terms.
    rows = [(i, "Ab1cD É-x", "en", s) for i, s in enumerate("aab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    terms = {r["term"]: (r["total"], {c["source"]: c["n"] for c in r["counts"]}) for r in sd.common_terms(docs, 3).collect()}
    assert terms == {t: (3, {"a": 2, "b": 1}) for t in ("ab", "cd", "É", "x")}


def test_products_in_narrow_blocks_equal_wide_ones(monkeypatch):
    draw = np.random.default_rng(1)
    counts = draw.geometric(0.05, (100, 6)) - 1
    sizes = [int(n) for n in counts.sum(0)]
    whole = sd.joint_prices(counts, sizes, 100)
    monkeypatch.setattr(sd, "BLOCK_COLUMNS", 37)
    assert sd.joint_prices(counts, sizes, 100) == whole
    shares = [[1 + sd.PARTS * (int(c) + 2) // (n + 200) for c in column] for column, n in zip(counts.T, sizes, strict=True)]
    assert whole == {(a, b): sum((p - q) ** 2 // (p + q) for p, q in zip(shares[a], shares[b], strict=True)) for a in range(6) for b in range(a + 1, 6)}


def test_registered_columns_by_hand(spark, tmp_path):
    rows = [(i, "red red" if i % 2 else "blue", "en", "odd" if i % 2 else "even") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in sd.document_source_divergence(spark, str(tmp_path)).orderBy("part", "source").collect()]
    # Two terms in ten documents each; "odd" has 20 of red, "even" 10 of blue.
    odd, even = {"red": 22 / 24, "blue": 2 / 24}, {"red": 2 / 14, "blue": 12 / 14}
    far = sum((odd[t] - even[t]) ** 2 / (odd[t] + even[t]) for t in odd) * 1e9
    assert [(f[:4], f[5]) for f in found] == [
        (("en", "even", "pair", "odd"), 1), (("en", "odd", "pair", "even"), 1), (("en", "even", "term", "blue"), 1), (("en", "odd", "term", "red"), 1)
    ]
    assert found[0][4] == found[1][4] == pytest.approx(far, rel=1e-6)
    both = {"red": 22 / 34, "blue": 12 / 34}
    assert found[3][4] == pytest.approx((odd["red"] - both["red"]) ** 2 / (odd["red"] + both["red"]) * 1e9, rel=1e-6)
    assert [key for key, _ in groupby(f[2] for f in found)] == ["pair", "term"]
