"""Likely buyers, id repairs and the search for keys and dependencies."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from sprocket.plans import buyers, id_repairs
from sprocket.plans.silver import silver_table
from tests.compare import assert_same_rows


def test_buyers_are_predicted_better_than_by_last_years_share(spark, sf0001, sf001, odd):
    for folder in (sf0001, sf001, odd):
        sales = silver_table(spark, folder, "crm_sales_details")
        found = buyers.build_likely_buyers(sales)
        known = buyers.quarters_with_orders(sales, buyers.FIRST_DAY)
        share = F.size(F.filter("quarters", lambda at: at >= -4)) / 4
        guesses = known.select("customer_id", share.alias("guess"))
        error = lambda c: F.avg(F.pow(F.col(c) - F.col("ordered").cast("int"), F.lit(2)))
        own, simple, rows = found.join(guesses, "customer_id").agg(error("probability"), error("guess"), F.count("*")).first()
        assert own <= 0.95 * simple
        assert rows == found.count() == sales.where("sls_order_dt < '2024-10-01'").agg(F.count_distinct("sls_cust_id")).first()[0]
        assert found.where("probability is null or not probability between 0 and 1 or ordered is null").isEmpty()


def test_later_lines_change_no_probability(spark, sf0001):
    sales = silver_table(spark, sf0001, "crm_sales_details")
    later = sales.where("sls_order_dt >= '2024-10-01'").withColumn("sls_cust_id", F.lit(7).cast("long"))
    changed = sales.where("sls_order_dt < '2024-10-01'").unionByName(later)
    one, two = ({r.customer_id: (r.probability, r.ordered) for r in buyers.build_likely_buyers(x).collect()} for x in (sales, changed))
    assert {k: p for k, (p, _) in one.items()} == {k: p for k, (p, _) in two.items()}
    assert any(o for _, o in one.values()) and not any(o for _, o in two.values())


def test_buyers_without_lines(spark, sf0001):
    assert buyers.build_likely_buyers(silver_table(spark, sf0001, "crm_sales_details").limit(0)).isEmpty()


def test_id_repairs_match_reference(spark, sf001, duck_sf001, odd, duck_odd):
    assert_same_rows(id_repairs.suggest_id_repairs(spark, sf001), duck_sf001, id_repairs.SUGGEST_ID_REPAIRS_SQL)
    assert assert_same_rows(id_repairs.suggest_id_repairs(spark, odd), duck_odd, id_repairs.SUGGEST_ID_REPAIRS_SQL) > 0


def one_slip(text: str, letters: str) -> set[str]:
    """Every text that one slip makes of this one."""
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters}
    found |= {a + x + b for a, b in cuts for x in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {text}


def test_every_slip_is_found_and_nothing_else(spark):
    draw = random.Random(3)
    texts = sorted({"".join(draw.choices("ABé", k=draw.randrange(7))) for _ in range(250)})
    left, right = (spark.createDataFrame([(t,) for t in part], f"{c} string") for part, c in ((texts[::2], "a"), (texts[1::2], "b")))
    want = {(a, b) for a in texts[::2] for b in texts[1::2] if b in one_slip(a, "ABé")}
    found = [tuple(r) for r in id_repairs.similar_ids(left, right, "a", "b").collect()]
    assert len(found) == len(want) > 100 and set(found) == want


def brute_force(rows: list[tuple], columns: list[str]) -> dict:
    """The same search by plain counting, every set of columns by itself."""

    def violations(names, dependent):
        at = [columns.index(c) for c in names]
        groups: dict = {}
        for r in rows:
            groups.setdefault(tuple(r[k] for k in at), Counter())[r[columns.index(dependent)] if dependent != "*" else None] += 1
        return len(rows) - sum(1 if dependent == "*" else max(g.values()) for g in groups.values())

    holds = lambda names, dependent: 100 * violations(names, dependent) <= len(rows)
    found = {}
    for names in [*combinations(columns, 1), *combinations(columns, 2)]:
        key = holds(names, "*")
        for dependent in ["*"] if key else [c for c in columns if c not in names and not holds((), c)]:
            if holds(names, dependent) and not (len(names) == 2 and any(holds((c,), "*") or holds((c,), dependent) for c in names)):
                found[names, dependent] = violations(names, dependent)
    return found
