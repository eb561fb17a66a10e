from pyspark.sql import functions as F

from sprocket.llm.quality import fit_quality, score_quality


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = fit_quality(docs, labels, F.col("doc_id") % 4 != 0)
    held_out = labels.where("doc_id % 4 = 0").select("doc_id", F.col("quality").alias("label"))
    found = score_quality(docs, known).join(held_out, "doc_id")
    assert found.where("(quality >= 0.3) = (label = 1)").count() >= 0.97 * found.count() > 50


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Plain words. " * 50_000, "x"), (3, "Plain", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(3, 1), (2, 0), (None, 1), (1, None)], "doc_id long, quality int")
    known = fit_quality(docs, labels, F.lit(True))
    scores = [r.quality for r in score_quality(docs, known).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    unknown = fit_quality(docs, labels.limit(0), F.lit(True))
    assert {r.quality for r in score_quality(docs, unknown).collect()} == {0.5}
    assert score_quality(docs.limit(0), known).count() == 0
