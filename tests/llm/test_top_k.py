import random

from pyspark.sql import functions as F

from sprocket.llm.top_k import quantised, top_k


def brute(queries, rows, k):
    out = set()
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force_with_ties_and_sparse_rows(spark):
    pick = random.Random(5)
    rows = [(i, [pick.choice([0, 0, 1, -2, 3]) for _ in range(pick.choice([4, 6]))]) for i in range(90)]
    rows += [(100 + i, [1, 1, 1, 1]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = top_k(df.where("vec_id % 10 = 0"), df, "vec_id", "v", k=5, group_rows=20)
    assert {tuple(r) for r in found.collect()} == brute([r for r in rows if r[0] % 10 == 0], rows, 5)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [0.5, 1.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (None, [1.0, 1.0]), (5, [-0.001, 0.25]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", quantised(F.col("e")).alias("v"))
    found = top_k(df.where("vec_id = 0 or vec_id = 1"), df, "vec_id", "v")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 5, 128 * -1 + 256 * 64), (0, 2, 6, 0)]
    assert top_k(df.limit(0), df.limit(0), "vec_id", "v").count() == 0
