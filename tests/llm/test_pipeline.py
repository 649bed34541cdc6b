"""The whole corpus pipeline over the smallest tables."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect_and_shards_are_gapless(spark, tables, monkeypatch):
    kept = {}

    def watched(name, stage):
        def run(spark, docs, sf_dir):
            kept[name] = docs.count(), docs.columns
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    out = corpus_pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [n for n, _ in kept.values()]
    assert all(columns == docs.columns for _, columns in kept.values())
    assert sizes[0] == docs.count() > sizes[1] > sizes[2] >= sizes[3]
    copies = Counter(r.doc_id for r in out.select("doc_id").collect())
    assert max(copies.values()) <= 2 and set(copies) <= {r.doc_id for r in docs.select("doc_id").collect()}
    places = out.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots"))
    assert all(r.n == r.last + 1 == r.slots for r in places.collect())
