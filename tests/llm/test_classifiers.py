"""Held-out accuracy of the classifiers on made-up texts and on the test tables, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlens.llm import language_id, quality, toxicity
from cartlens.llm.common import read_table

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_share(spark, scored, column, truth):
    """Share of held-out rows whose ``column`` equals the truth."""
    known = read_table(spark, DATA, "documents" if truth == "lang" else "labels").select("doc_id", F.col(truth).alias("truth")).dropna()
    row = scored.where("held_out").join(known, "doc_id").agg(F.avg((F.col(column) == F.col("truth")).cast("double")), F.count(F.lit(1))).first()
    assert row[1] > 500
    return row[0]


def test_toxic_documents_are_found(spark):
    scored = toxicity.toxicity_scores(spark, DATA).cache()
    assert held_out_share(spark, scored, "predicted", "toxic") > 0.96
    toxic = read_table(spark, DATA, "labels").where("toxic = 1")
    assert scored.where("held_out").join(toxic, "doc_id").agg(F.avg("predicted")).first()[0] > 0.8


def test_threshold_never_parts_equal_scores():
    toxic = np.array([1.0] + [0.0] * 9)
    assert toxicity._threshold(np.zeros(10), toxic) > 0  # nothing is told apart, so nothing is rejected
    assert 0 < toxicity._threshold(np.array([3.0] + [0.0] * 9), toxic) < 3


def test_thresholds_follow_all_labelled_texts(spark):
    # Made-up texts: the first word tells the kind, and one text in twenty is German.
    rows = [(i, f"{'vile' if i % 2 else 'kind'} w{i % 7} w{i % 11}", "de" if i % 40 < 2 else "en", i % 2) for i in range(2400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), per_label=100)
    assert set(model.thresholds) == {"de", "en"}


def test_learned_texts_count_for_the_mix_but_not_for_the_scores(spark):
    def shift(learned_clean):
        rows = [("en", 0, True, -9.0, learned_clean), ("en", 0, False, -1.0, 80), ("en", 0, False, 1.0, 20), ("en", 1, False, 0.0, 20), ("en", 1, False, 2.0, 20)]
        model = toxicity.train([], np.zeros(0))
        toxicity.set_thresholds(model, pd.DataFrame(rows, columns=["lang", "label", "learned", "logit", "texts"]))
        return model.shift

    assert shift(0) == 0.5 and shift(900) == -1.5


def test_quality_follows_the_labels(spark):
    assert held_out_share(spark, quality.quality_scores(spark, DATA), "predicted", "quality") > 0.97


def test_languages_are_told_apart(spark):
    assert held_out_share(spark, language_id.document_languages(spark, DATA), "lang_pred", "lang") > 0.98


def test_families_by_code():
    assert language_id.family_of("en-GB") == language_id.family_of("de") != language_id.family_of("pt_BR")
    assert language_id.family_of("xx") == "only xx"


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows_get_scores(spark, odd_docs, odd_rows, no_docs, labelled):
    rows = [(i, i % 2, i % 3 % 2) for i in range(60)] + [(3, None, None), (3, 1, 1), (None, 1, 1)] if labelled else []
    labels = spark.createDataFrame(rows, "doc_id long, toxic int, quality int")
    scored = toxicity.with_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels)).select("score").collect()
    scored += odd_docs.select(quality.quality_score(F.col("text"), quality.fit_quality(odd_docs, labels)).alias("score")).collect()
    assert len(scored) == 2 * len(odd_rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.drop_toxic(no_docs, labels).count() == 0
    model = language_id.fit_language(odd_docs if labelled else no_docs)
    found = odd_docs.select("text", language_id.language(F.col("text"), model).alias("x")).select("text", "x.*").collect()
    assert len(found) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["lang_pred"] == "und" for r in found if not labelled or not (r["text"] or "").strip())


def test_signs_that_count_as_numbers_are_no_letters():
    assert not any(map(language_id.has_letter, ["", "½ ² ① 7 _ !", "\n"]))
    assert all(map(language_id.has_letter, ["½ a", "é", "字", "ß!"]))
