"""The corpus pipeline from end to end on a small table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_shards_what_its_stages_keep(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    result = corpus_pipeline.run(spark, data)
    assert result.columns == [*docs.columns, "curve", "shard", "slot"]
    ids = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert 0 < len(ids) < docs.count()
    assert result.select(*docs.columns).distinct().join(docs.distinct(), docs.columns, "left_anti").isEmpty()


def test_stages_take_odd_rows_and_return_columns_of_any_name(spark, odd_docs, no_docs, tmp_path):
    clashing = ["component_id", "score", "toxic", "_rank", "_key", "_copies", "_doc", "_piece", "others", "label", "taken", "a.b", "curve"]

    def with_clashes(docs):
        # Each value tells which row it belongs to.
        return docs.withColumns({c: F.concat_ws("/", F.lit(c), "doc_id", F.xxhash64("text")) for c in clashing})

    odd_docs.where("doc_id is not null").selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    odd_docs.where("doc_id < 3").selectExpr("doc_id as item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = with_clashes(odd_docs)
        added = ["curve", "shard", "slot"] if name == "sharding" else []
        kept = stage(spark, docs, str(tmp_path))
        same = [c for c in docs.columns if c not in added]
        assert kept.columns == [*same, *added]
        known = {tuple(r) for r in docs.select(*[f"`{c}`" for c in same]).collect()}
        found = [tuple(r)[: len(same)] for r in kept.collect()]
        assert found and set(found) <= known, name
        assert stage(spark, with_clashes(no_docs), str(tmp_path)).isEmpty()
