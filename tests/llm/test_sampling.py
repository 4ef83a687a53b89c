"""Training samples hold whole texts of every length."""

from __future__ import annotations

from cartlens.llm.sampling import labelled_sample


def test_every_label_keeps_whole_texts_within_its_characters(spark):
    sizes = {"short": [10] * 20, "long": [9_000] * 20, "mixed": [10] * 10 + [200_000], "huge": [300_000, 300_001]}
    rows = [(label, size) for label, own in sizes.items() for size in own]
    docs = spark.createDataFrame([(i, "x" * size) for i, (_, size) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (label, _) in enumerate(rows)], "doc_id long, label string")
    found = labelled_sample(docs, labels, per_label=20, mean_chars=5_000)
    kept = found["text"].str.len().groupby(found["label"]).agg(list).to_dict()
    assert kept["short"] == [10] * 20 and kept["long"] == [9_000] * 11 and kept["mixed"] == [10] * 10
    assert len(kept["huge"]) == 1 and kept["huge"][0] >= 300_000
