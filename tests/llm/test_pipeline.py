"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import sentence


def test_stages(spark, tmp_path):
    leak, passage = sentence(31, 30), sentence(32, 40)
    texts = {1: sentence(33, 200), 2: sentence(33, 200), 3: "12 34", 4: sentence(34, 90) + " " + leak,
             5: passage + " " + sentence(35, 80), 6: sentence(36, 70) + " " + passage, 7: None, 8: sentence(37, 60)}
    rows = [(k, text, "en" if text else None, "s", len(text or "")) for k, text in texts.items()]
    rows.append(rows[-1])  # a repeated row
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 4, 5, 6, 8, 8], [1, 4, 5, 6, 8], [1, 4, 5, 6, 8], [1, 5, 6, 8]]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[5].text == sentence(35, 80) and left[6].text.strip() == sentence(36, 70)
    assert all(r.n_chars == len(r.text) for r in left.values())
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == {1, 5, 6, 8}
