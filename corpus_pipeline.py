"""From raw documents to training shards.

Five stages, each taking (spark, docs, data_dir) and working on what the stage before it
kept. All but the last return documents with their own columns; the last adds
``curve``, ``shard`` and ``slot``. Between stages the documents are written to the
session's work folder, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.common import read_table, staged
from cartlens.llm.mixing import mixed_documents
from cartlens.llm.phrase_index import drop_contaminated
from cartlens.llm.sharding import hilbert_shards
from cartlens.llm.simhash import keep_one_of_each
from cartlens.llm.toxicity import drop_toxic

SHARDS = 16


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stems from the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents out to shards along a Hilbert curve over their metadata."""
    return hilbert_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
