"""Properties: surrogate keys are exactly 1..N in the requested order whatever
the partitioning; hot-key salting never changes a join; plans stay in the JVM
and never move table-sized input into one partition."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprocket.operators import lookup_join, surrogate_key

_ROW = st.tuples(
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "B", "b ", ""])),
    st.one_of(st.none(), st.integers(0, 2)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, min_size=0, max_size=40), parts=st.integers(1, 6))
def test_surrogate_keys_are_gap_free_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k INT, s STRING, v INT").repartition(parts)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = sorted(surrogate_key(df, order, "key").collect(), key=lambda r: r["key"])
    assert [r["key"] for r in got] == list(range(1, len(rows) + 1))

    def sort_key(r):
        return tuple((v is not None, v) for v in (r[0], r[1], r[2]))

    assert [sort_key(tuple(r)[1:]) for r in got] == sorted(sort_key(r) for r in rows)
    assert Counter(tuple(r)[1:] for r in got) == Counter(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    probe=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=60),
    lookup=st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=10),
)
def test_salted_lookup_equals_plain_join(spark, probe, lookup):
    p = spark.createDataFrame([(k, i) for i, k in enumerate(probe)], "k INT, line INT")
    d = spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(lookup)], "dk INT, v STRING")
    salted = lookup_join(p, F.col("k"), d, "dk", force_shuffle=True)
    plain = p.join(d, p["k"] == d["dk"], "left")
    assert Counter(map(tuple, salted.select("k", "line", "dk", "v").collect())) == Counter(
        map(tuple, plain.select("k", "line", "dk", "v").collect())
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales", "dim_customers", "dim_products"])
def test_gold_plans_stay_in_the_jvm_and_parallel(spark, sf001, name):
    from sprocket.plans import gold

    plan = _plan(getattr(gold, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_report_plans_have_no_python(spark, sf001):
    from sprocket.plans import quality, reports

    for job in (reports.sales_by_month, reports.cohort_retention, reports.customer_report, quality.quality_report):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from sprocket.plans import quality

    plan = _plan(quality.check_sales_order_dt_invalid(spark, sf001))
    assert "ReadSchema: struct<sls_order_dt:int>" in plan
