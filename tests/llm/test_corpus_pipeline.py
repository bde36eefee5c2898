"""The corpus pipeline from documents to packed sequences. All texts here are made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect(spark, tmp_path):
    r = random.Random(12)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(2000)]
    good = [" ".join(r.choices(words, k=60)) for _ in range(150)]
    bad = [" ".join(f"{w}###" for w in r.choices(words, k=40)) for _ in range(80)]
    item = " ".join(words[:14])
    texts = [*good, *bad, good[0], good[1] + " extra", f"{good[2]} {item}. {good[3]}", None, ""]
    docs = spark.createDataFrame([(k, t, "en", "src", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 150), 0) for k in range(230)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        left.append({row["doc_id"]: row["text"] for row in kept.collect()})
    assert set(range(150)) <= set(left[0]) and len(set(range(150, 230)) & set(left[0])) <= 4
    assert set(left[0]) - set(left[1]) == {230, 231}
    assert set(left[2]) == set(left[1]) and item not in left[2][232] and good[2] in left[2][232]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row["doc_id"] for row in packed.select("doc_id").distinct().collect()} == set(left[2])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
