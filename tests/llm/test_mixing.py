import pytest
from pyspark.sql import functions as F

from sprocket.llm.mixing import mix, share_out


def rows_of(spark, count=400):
    # Made-up documents: one source has most of them, one a single long text.
    rows = [(i, "big" if i % 3 else f"s{i % 5}", "de" if i % 7 < 3 else "en", 1 + i * 37 % 211) for i in range(count)]
    return spark.createDataFrame([*rows, (count, None, "en", 5000), (count + 1, "big", None, None)], "doc_id long, source string, lang string, size long")


def test_targets_stop_at_three_times_the_size(spark):
    groups = spark.createDataFrame([("a", 1000, 1.0), ("b", 10, 2.0), ("c", 100, 3.0), ("d", 0, 1.0)], "source string, size long, weight double")
    found = {r.source: r.target for r in share_out(groups, "size", "weight").collect()}
    assert found == {"a": 780.0, "b": 30.0, "c": 300.0, "d": 0.0}
    assert share_out(groups.limit(0), "size", "weight").count() == 0


def test_sources_come_near_their_targets(spark):
    docs = rows_of(spark)
    sizes = {r.source: r.words for r in docs.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = {source: words * rate for (source, words), rate in zip(sorted(sizes.items(), key=str), (0.0, 0.3, 3.0, 1.0, 2.5, 1.9, 1.0))}
    mixed = mix(docs, {"source": spark.createDataFrame(list(targets.items()), "source string, target double")})
    found = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()}
    assert mixed.count() == docs.count() and mixed.agg(F.max("copies")).first()[0] == 3
    for source, target in targets.items():
        assert found[source] == pytest.approx(target, rel=0.02) or source is None
    assert sorted(mixed.collect(), key=str) == sorted(mix(docs.repartition(5), {"source": spark.createDataFrame(list(targets.items()), "source string, target double")}).collect(), key=str)


def test_two_margins_hold_at_once(spark):
    docs = rows_of(spark, 3000).where("source is not null and lang is not null")
    wanted = {}
    for margin, shares in (("source", {"big": 0.4}), ("lang", {"de": 0.7, "en": 0.3})):
        total = docs.agg(F.sum("size")).first()[0]
        wanted[margin] = {value: share * total for value, share in shares.items()}
    mixed = mix(docs, {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in wanted.items()})
    for margin, targets in wanted.items():
        found = dict(mixed.groupBy(margin).agg(F.sum(F.col("size") * F.col("copies"))).collect())
        assert all(found[value] == pytest.approx(target, rel=0.01) for value, target in targets.items())


def test_long_and_short_texts_are_taken_alike(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a' as source", "if(id % 2 = 0, 10, 1000) as size")
    mixed = mix(docs, {"source": spark.createDataFrame([("a", 4000 * 505 * 0.25)], "source string, target double")})
    copies = dict(mixed.groupBy("size").agg(F.avg("copies")).collect())
    assert copies[10] == pytest.approx(0.25, abs=0.01) and copies[1000] == pytest.approx(0.25, abs=0.01)


def test_odd_rows_and_clashing_names(spark):
    row = (1, "a", 4, "x", "y", 9)
    docs = spark.createDataFrame([row, row, (None, "a", None, None, None, None)], "doc_id long, source string, size long, plan string, bucket string, copies long")
    target = spark.createDataFrame([("a", 16.0)], "source string, target double")
    assert sorted(tuple(r) for r in mix(docs, {"source": target}).where("doc_id = 1").collect()) == [(1, "a", 4, "x", "y", 2)] * 2
    assert mix(docs.limit(0), {"source": target}).count() == 0
