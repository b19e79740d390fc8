"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm.storage import written


def test_stages_keep_columns_and_clean_documents(spark, tiny, odd):
    for base in (tiny, odd):
        docs = spark.read.parquet(f"{base}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, base)
            assert after.columns == docs.columns, name
            n, m = docs.count(), after.count()
            assert 0.5 * n <= m <= n, (name, n, m)
            docs = written(after, "stage")
    assert corpus_pipeline.run(spark, tiny).count() > 0
