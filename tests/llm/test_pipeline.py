"""Stages of the corpus pipeline on documents with more columns than the stages know."""

from __future__ import annotations

import corpus_pipeline


def test_extra_columns_keep_their_values(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = ["score", "words", "n_removed", "kept", "row", "n_words", "component_id"]
    wide = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, wide, small_dir)
        assert rows.columns == wide.columns, name
        kept = rows.collect()
        assert 0 < len(kept) <= docs.count(), name
        assert all(r[n] == f"{n}{r['doc_id']}" for r in kept for n in names), name
