"""Near-duplicates and repeated lines against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash

from cartlens.llm import simhash
from cartlens.llm.components import connected_components
from cartlens.llm.line_dedup import drop_repeated_lines


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
    return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))


def classes(values, linked):
    """The smallest member of each value's class, by comparing every pair."""
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


def test_fingerprints_and_components_of_odd_documents(odd_docs, odd_rows):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    prints = sorted({plain_fingerprint(t) for _, t, _, _ in odd_rows})
    group = classes(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, text, _, _ in odd_rows:
        if i is not None:
            g = group[plain_fingerprint(text)]
            first[g] = min(first.get(g, i), i)
    by_print = {p: first.get(group[p]) for p in prints}
    for row in found:
        assert row["component_id"] == by_print[row["print"] & (2**64 - 1)]
    want = Counter((i, plain_fingerprint(t)) for i, t, _, _ in odd_rows)
    assert Counter((r["doc_id"], r["print"] & (2**64 - 1)) for r in found) == want


def test_crowded_subtries_are_split_and_lose_no_link(spark, monkeypatch):
    draw = random.Random(5)
    # Many numbers that share most bits, so that every block of bits is crowded.
    base = draw.getrandbits(64)
    values = {base ^ sum(1 << b for b in draw.sample(range(0, 64, 3), draw.randint(0, 6))) for _ in range(500)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    monkeypatch.setattr(simhash, "NODE_ROWS", 40)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"))
    assert all(((r["u"] ^ r["v"]) & (2**64 - 1)) for r in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = classes(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "u long, v long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each(odd_docs).collect()
    groups = {r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(g for g in groups if g is not None)
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_repeated_passages_go_and_every_line_stays_once(odd_docs, odd_rows, no_docs):
    texts = {}
    for i, text, _, _ in odd_rows:
        texts[i, text] = None if text is None else text.split("\n")
    order = sorted(texts, key=lambda k: (k[0] is not None, k[0] or 0))
    seen, gone = set(), {k: set() for k in order}
    for k in order:
        own = texts[k] or []
        for at, n in ((at, n) for at in range(len(own)) for n in (1, 2, 3) if at + n <= len(own)):
            window = tuple(own[at : at + n])
            if n == min(3, len(own)) or len(" ".join(window).split()) > 50:
                if window in seen:
                    gone[k] |= set(range(at, at + n))
                seen.add(window)
    found = drop_repeated_lines(odd_docs).collect()
    assert len(found) == len(odd_rows)
    want = Counter(
        (i, None if t is None else "\n".join(x for at, x in enumerate(texts[i, t]) if at not in gone[i, t]), len(gone[i, t])) for i, t, _, _ in odd_rows
    )
    assert Counter((r["doc_id"], r["text"], r["n_removed"]) for r in found) == want
    assert sum(map(len, gone.values())) > 3000
    assert drop_repeated_lines(no_docs).count() == 0


def test_short_copies_and_long_passages_on_few_lines_go(spark):
    long_line, half = " ".join(f"a{i}" for i in range(51)), " ".join(f"b{i}" for i in range(26))
    texts = ["one line", "two\nlines", f"x\n{long_line}\ny", f"{half}\n{half} c\nz\nz", "one line", "two\nlines",
             f"p\nq\n{long_line}\nr", f"s\n{half}\n{half} c\nt", f"{half}\nu\none line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(docs).collect()}
    assert found == {i: (t, 0) for i, t in enumerate(texts)} | {4: ("", 1), 5: ("", 2), 6: ("p\nq\nr", 1), 7: ("s\nt", 2)}
