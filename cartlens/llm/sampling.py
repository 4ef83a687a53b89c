"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters that a label's texts may have on average if all of its rows are drawn.
MEAN_CHARS = 8_000
_PARTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, mean_chars: int = MEAN_CHARS) -> pd.DataFrame:
    """About ``per_label`` texts for each value of ``label``, the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left out, as
    are null texts. Which documents are drawn follows a hash of their ids. Texts
    of any length are drawn, and kept whole. If those of a label have more than ``per_label * mean_chars``
    characters together, the last ones drawn are left out, but never all. The
    result has the columns of ``docs`` and ``label``, and no set order.
    """
    known = labels.select("doc_id", "label").dropna().distinct()
    counts = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_PARTS))
    drawn = known.join(F.broadcast(counts), "label").where(draw < F.lit(float(per_label * _PARTS)) / F.col("n")).drop("n")
    limit, chars = F.lit(per_label * mean_chars), F.char_length("text")
    # A text that is too long by itself comes last, and is taken only if its label has no other.
    in_turn = Window.partitionBy("label").orderBy(chars > limit, draw, "doc_id", chars, F.xxhash64("text"))
    texts = docs.where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
    fit = texts.withColumns({"_turn": F.row_number().over(in_turn), "_chars": F.sum(chars).over(in_turn.rowsBetween(Window.unboundedPreceding, 0))})
    kept = fit.where((F.col("_turn") == 1) | (F.col("_chars") <= limit)).drop("_turn", "_chars")
    return kept.toArrow().to_pandas().sort_values("doc_id", ignore_index=True)
