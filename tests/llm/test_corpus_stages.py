from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import prose


def test_leaks_are_dropped_by_text_and_id(spark, tmp_path):
    """A leak without an id goes; a clean text that shares its id with a leak stays."""
    item = prose(1, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"see {item}"), (None, prose(2, 40)), (5, f"so {item}"), (5, prose(3, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {rows[1], rows[3]}


def test_whole_short_items_are_leaks(spark, tmp_path):
    """Six words prove a leak, five do not."""
    items = [(n, prose(n, n)) for n in (5, 6, 9)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(n, f"see {text} here") for n, text in items], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [5]
