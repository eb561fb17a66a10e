"""Readers of the raw tables."""

from collections import Counter

from sprocket import schemas
from sprocket.sources import read_evenly


def test_lines_of_one_row_group_are_dealt_to_many_tasks(spark, scratch):
    names = [c for c, _ in schemas.BRONZE["crm_sales_details"]]
    # Made-up lines, half of them equal.
    rows = [(f"SO{i if i % 2 else 0}", "P", 1, 20200101, 20200102, 20200103, 5, 1, 5) for i in range(2000)]
    lines = spark.createDataFrame(rows, schemas.struct(schemas.BRONZE["crm_sales_details"])).coalesce(1)
    lines.write.parquet(f"{scratch}/crm_sales_details.parquet")
    found = read_evenly(spark, scratch, "crm_sales_details", task_rows=100)
    tasks = found.rdd.glom().map(len).collect()
    assert found.columns == names and Counter(map(tuple, found.collect())) == Counter(rows)
    assert len(tasks) == 20 and max(tasks) < 200
