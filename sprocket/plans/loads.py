"""Loads: CSV extract lines into bronze, bronze into silver, silver into gold.

``load_bronze`` parses every line once and stages the result, partitioned by
target table, below the warehouse root; per-file counts, the quarantine of
rejected lines and the six typed tables all read that staging copy, so the raw
text is read once however many outputs there are. Per-file statuses follow the
load order within each batch: a file with more rejects than ``max_errors``
fails and loads nothing, later files of its batch are skipped, and the job
raises after recording its report.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sprocket import schemas
from sprocket.functions import text_length
from sprocket.operators import broadcast_if_small
from sprocket.plans.gold import Gold, build_gold, gold_from_warehouse
from sprocket.plans.orders import SALES, batch_lines, given_lines, latest_orders
from sprocket.plans.silver import CLEANSERS
from sprocket.plans.warehouse import LAYERS, LoadError, Warehouse, record_report
from sprocket.settings import TEXT_LIMIT, fresh_dir
from sprocket.sources import read_bronze, read_table
from sprocket.sources.extract import (
    accepted_rows,
    any_reject_reason,
    rejected_lines,
    typed_rows,
    with_fields,
    with_source,
)

# The property of the gold fact that holds the stamp of the silver it shows.
STAMP = "silver_stamp"

# Every fact row with the attributes of its customer and product.
SALES_REPORT_VIEW = """
SELECT f.order_number, f.order_date, c.customer_number, c.country, p.product_number, p.product_name, p.catagory,
       f.sales_amount, f.sales_quantity
FROM {fact_sales} f
LEFT JOIN {dim_customers} c ON f.customer_key = c.customer_key
LEFT JOIN {dim_products} p ON f.product_key = p.product_key
"""

FILE_REPORT = "file_path STRING, target_table STRING, status STRING, rows_loaded BIGINT, rows_rejected BIGINT"


def stage_lines(lines: DataFrame, path: str) -> DataFrame:
    """Classify every line (header, empty, content), attach its batch, target
    table and reject reason, and write it once, partitioned by table."""
    kind = (
        F.when(F.col("line_no").eqNullSafe(1), F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .otherwise(F.lit("content"))
    )
    staged = with_fields(with_source(lines)).withColumn("kind", kind)
    staged = staged.withColumn("reason", F.when(F.col("kind") == "content", any_reject_reason()))
    staged.write.partitionBy("table").parquet(path)
    return lines.sparkSession.read.parquet(path)


def file_statuses(staged: DataFrame, max_errors: int | None) -> DataFrame:
    """One row per file: target table, status, rows loaded and rejected.

    The window runs over the per-file counts (one row per file), ordered by
    the load order within each batch."""
    content = F.col("kind") == "content"
    files = staged.groupBy("file_path", "batch", "file_order", "table").agg(
        F.count_if(content & F.col("reason").isNull()).alias("accepted"),
        F.count_if(content & F.col("reason").isNotNull()).alias("rejected"),
    )
    failed = F.lit(False) if max_errors is None else F.col("rejected") > max_errors
    first_fail = F.min(F.when(failed & F.col("table").isNotNull(), F.col("file_order"))).over(
        Window.partitionBy("batch")
    )
    files = files.withColumn("_first_fail", first_fail)
    status = (
        F.when(F.col("table").isNull(), F.lit("skipped"))
        .when(F.col("_first_fail").isNull() | (F.col("file_order") < F.col("_first_fail")), F.lit("ok"))
        .when(F.col("file_order") == F.col("_first_fail"), F.lit("failed"))
        .otherwise(F.lit("skipped"))
    )
    files = files.withColumn("status", status)
    return files.select(
        "file_path",
        F.col("table").alias("target_table"),
        "status",
        F.when(F.col("status") == "ok", F.col("accepted")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.when(F.col("status") == "skipped", F.lit(0)).otherwise(F.col("rejected")).cast("long").alias("rows_rejected"),
    )


def run_load_bronze(wh: Warehouse, lines: DataFrame, max_errors: int | None = 10) -> DataFrame:
    """Full refresh of the six bronze tables from extract lines; returns the
    per-file report and raises ``LoadError`` when a file failed."""
    spark = wh.spark
    wh.ensure()
    staged = stage_lines(lines, f"{wh.root.rstrip('/')}/_staging/bronze-{uuid.uuid4().hex[:12]}")
    report_rows = [r.asDict() for r in file_statuses(staged, max_errors).collect()]
    ok_files = spark.createDataFrame(
        [(r["file_path"],) for r in report_rows if r["status"] == "ok"], "file_path STRING"
    )
    accepted = (
        staged.where((F.col("kind") == "content") & F.col("reason").isNull())
        .join(broadcast_if_small(ok_files), "file_path", "left_semi")
    )
    failed = [r["file_path"] for r in report_rows if r["status"] == "failed"]
    seconds = {}
    if not failed:
        for table in schemas.TABLE_ORDER:
            start = time.perf_counter()
            wh.overwrite("bronze", table, typed_rows(accepted.where(F.col("table") == table), table))
            seconds[table] = time.perf_counter() - start
    quarantine = staged.where((F.col("kind") == "content") & F.col("reason").isNotNull())
    wh.write_new("bronze", "rejected_lines", quarantine.select("file_path", "line_no", "line", "reason"))
    report = spark.createDataFrame(
        [tuple(r[c] for c in ("file_path", "target_table", "status", "rows_loaded", "rows_rejected")) for r in report_rows],
        FILE_REPORT,
    )
    record_report(
        wh,
        [
            {"layer": "bronze", "table_name": r["target_table"], "status": r["status"], "rows": r["rows_loaded"],
             "seconds": seconds.get(r["target_table"]),
             "error": f"{r['file_path']}: {r['rows_rejected']} rejected lines" if r["rows_rejected"] else None}
            for r in report_rows
        ],
        time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime()),
    )
    if failed:
        raise LoadError(f"bronze load failed for {', '.join(sorted(failed))}", report_rows)
    return report


def over_long(df: DataFrame, limit: int | None) -> Column:
    """Whether a row holds text over ``limit`` characters (trailing spaces not counted)."""
    flag = F.lit(False)
    if limit:
        for f in df.schema.fields:
            if f.dataType.simpleString() == "string":
                flag = flag | F.coalesce(text_length(f.name) > limit, F.lit(False))
    return flag


def write_silver(wh: Warehouse, table: str, clean: DataFrame, replace: bool, max_errors: int | None = None) -> tuple[int, int, DataFrame | None]:
    """Write cleansed rows into a silver table (replacing or appending), keeping
    out rows whose text breaks the length limit. Returns rows written, rows
    kept out, and those rows in quarantine form (or None). The kept-out rows
    are counted during the write and only read again when there are some. With
    more than ``max_errors`` of them, a replaced table keeps its old rows."""
    flag = over_long(clean, wh.text_limit)
    seen = Observation()
    counted = clean.observe(seen, F.count_if(flag).alias("too_long"))

    def accept() -> None:
        if max_errors is not None and (found := int(seen.get["too_long"])) > max_errors:
            raise ValueError(f"{found} rows of {table} exceed the text limit")

    fitting = counted.where(~flag)
    written = wh.overwrite("silver", table, fitting, accept) if replace else wh.append("silver", table, fitting)
    n_rejected = int(seen.get["too_long"])
    rejected = None
    if n_rejected:
        rejected = clean.where(flag).select(
            F.lit(table).alias("table_name"),
            F.lit("too_long").alias("reason"),
            F.to_json(F.struct(*clean.columns)).alias("row"),
        )
    return written, n_rejected, rejected


def run_load_silver(wh: Warehouse, bronze: dict[str, DataFrame], as_of=None, max_errors: int | None = None) -> list[dict]:
    """Full refresh of the six silver tables, each from its own bronze table,
    stamped with one ``as_of``.

    Rows with text over the tables' length limit are not written; they go to
    the ``rejected_rows`` quarantine table (as JSON, with the table name and
    reason), as the bronze load does with over-long fields. A step with more
    than ``max_errors`` such rows fails. The load stops at the first failure,
    records it and raises."""
    run_at = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    report = []
    quarantine = []
    for table in schemas.TABLE_ORDER:
        start = time.perf_counter()
        try:
            written, n_rejected, rejected = write_silver(wh, table, CLEANSERS[table](bronze[table], as_of), True, max_errors)
            if rejected is not None:
                quarantine.append(rejected)
        except Exception as exc:
            report.append({"layer": "silver", "table_name": table, "status": "failed", "rows": None,
                           "seconds": time.perf_counter() - start, "error": str(exc).splitlines()[0]})
            record_report(wh, report, run_at)
            raise LoadError(f"silver load failed at {table}", report) from exc
        report.append({"layer": "silver", "table_name": table, "status": "ok", "rows": written,
                       "rejected": n_rejected, "seconds": time.perf_counter() - start, "error": None})
    if quarantine:
        wh.write_new("silver", "rejected_rows", reduce(DataFrame.unionByName, quarantine))
    record_report(wh, report, run_at)
    return report


def run_append_silver(wh: Warehouse, bronze: dict[str, DataFrame], runs: int = 1, as_of=None) -> dict[str, int]:
    """Append the cleansed rows of every bronze table ``runs`` times, binding
    columns by position and removing nothing; over-long rows go to the
    quarantine each time. Returns the rows now in each silver table."""
    for _ in range(runs):
        quarantine = []
        for table in schemas.TABLE_ORDER:
            _, _, rejected = write_silver(wh, table, CLEANSERS[table](bronze[table], as_of), False)
            if rejected is not None:
                quarantine.append(rejected)
        if quarantine:
            rejected_rows = reduce(DataFrame.unionByName, quarantine)
            if wh.exists("silver", "rejected_rows"):
                wh.append("silver", "rejected_rows", rejected_rows)
            else:
                wh.write_new("silver", "rejected_rows", rejected_rows)
    return {t: wh.table("silver", t).count() for t in schemas.TABLE_ORDER}


def silver_stamp(wh: Warehouse) -> str:
    """Stands for what silver holds now: the files of its tables. Loads, appends
    and changes of single parts all write new files, so each gives a new stamp."""
    files = sorted(f for t in schemas.TABLE_ORDER for f in wh.table("silver", t).inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def stamp_gold(wh: Warehouse, stamp: str) -> None:
    """Note which state of silver the gold tables show."""
    wh.spark.sql(f"ALTER TABLE {wh.name('gold', 'fact_sales')} SET TBLPROPERTIES ('{STAMP}' = '{stamp}')")


def run_publish_gold(wh: Warehouse) -> list[dict]:
    """Rebuild the three gold tables from the current silver tables, all from one
    numbering. They are switched together, so a failure leaves the old ones. The
    view ``sales_report`` shows them as one flat table."""
    stamp = silver_stamp(wh)
    silver = {t: wh.table("silver", t) for t in schemas.TABLE_ORDER}
    gold = build_gold(silver)
    start = time.perf_counter()
    run_at = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    tables = {name: getattr(gold, name) for name in ("dim_customers", "dim_products", "fact_sales")}
    try:
        rows = wh.write_all("gold", tables)
        stamp_gold(wh, stamp)
        wh.publish_view("gold", "sales_report", SALES_REPORT_VIEW.format(**{t: wh.name("gold", t) for t in tables}))
    except Exception as exc:
        report = [{"layer": "gold", "table_name": name, "status": "failed", "rows": None, "seconds": time.perf_counter() - start, "error": str(exc).splitlines()[0]} for name in tables]
        record_report(wh, report, run_at)
        raise LoadError("gold publish failed", report) from exc
    report = [{"layer": "gold", "table_name": name, "status": "ok", "rows": rows[name], "seconds": time.perf_counter() - start, "error": None} for name in tables]
    record_report(wh, report, run_at)
    return report


def given_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, source_dir, t) for t in schemas.TABLE_ORDER}


def new_warehouse(spark: SparkSession, text_limit: int | None = None) -> Warehouse:
    """A new warehouse with namespaces of its own, so runs never share tables.
    Without a text limit every cleansed row is loaded."""
    root = fresh_dir(spark, "warehouse")
    run = root.rsplit("-", 1)[1]
    return Warehouse(spark, root, {layer: f"{layer}_{run}" for layer in LAYERS}, text_limit)


def init_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the namespaces and the twelve tables with the given tables' columns
    and types (no rows are read), and list the columns as created."""
    bronze = {
        t: [(f.name, f.dataType.simpleString()) for f in read_table(spark, source_dir, t).schema.fields]
        for t in schemas.TABLE_ORDER
    }
    return new_warehouse(spark, TEXT_LIMIT).init(bronze)


def load_bronze(spark: SparkSession, source_dir: str, max_errors: int | None = None) -> DataFrame:
    """Load every extract batch below ``source_dir`` into a fresh warehouse."""
    lines = read_table(spark, source_dir, "extract_lines")
    return run_load_bronze(new_warehouse(spark, TEXT_LIMIT), lines, max_errors)


def csv_ingest_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows of every accepted sales_details extract line."""
    lines = read_table(spark, source_dir, "extract_lines")
    return accepted_rows(lines, "crm_sales_details", keep=["file_path", "line_no"])


def quarantine_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract line the bronze load rejects, with its first reason."""
    return rejected_lines(read_table(spark, source_dir, "extract_lines"))


def load_silver(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Refresh the silver tables of a fresh warehouse from the given tables as bronze."""
    wh = new_warehouse(spark)
    wh.ensure()
    report = run_load_silver(wh, given_bronze(spark, source_dir), as_of)
    return spark.createDataFrame(
        [(r["table_name"], r["status"], r["rows"]) for r in report], "table_name STRING, status STRING, rows BIGINT"
    )


def append_load_silver(spark: SparkSession, source_dir: str, runs: int = 2, as_of=None) -> DataFrame:
    """Append the cleansed rows ``runs`` times without truncating, binding by
    position, and report the resulting row count of each silver table."""
    wh = new_warehouse(spark)
    wh.init()
    counts = run_append_silver(wh, given_bronze(spark, source_dir), runs, as_of)
    return spark.createDataFrame(list(counts.items()), "table_name STRING, rows BIGINT")


def publish_gold_views(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Load silver from the given tables, publish gold and report its row counts."""
    wh = new_warehouse(spark)
    wh.ensure()
    run_load_silver(wh, given_bronze(spark, source_dir), as_of)
    report = run_publish_gold(wh)
    return spark.createDataFrame([(r["table_name"], r["rows"]) for r in report], "object_name STRING, rows BIGINT")


def run_refresh(wh: Warehouse, bronze: dict[str, DataFrame], as_of=None) -> list[dict]:
    """Bronze to gold in order: namespaces and tables if absent, silver full
    refresh, then gold. Stops and raises at the first failure, with the report."""
    wh.ensure()
    report = run_load_silver(wh, bronze, as_of)
    return report + run_publish_gold(wh)


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    report = run_refresh(new_warehouse(spark), given_bronze(spark, source_dir), as_of)
    return spark.createDataFrame(
        [(r["layer"], r["table_name"], r["rows"]) for r in report], "layer STRING, table_name STRING, rows BIGINT"
    )


def run_extracts_to_gold(wh: Warehouse, given: dict[str, DataFrame], lines: DataFrame, as_of=None, max_errors: int | None = None) -> Gold:
    """Load extract lines and the given tables into bronze, silver from those
    bronze tables, and return gold over silver as it then stands. An order that is
    sent again replaces its earlier lines. Rejected lines, load reports and
    failures are handled as in the single loads."""
    run_load_bronze(wh, lines, max_errors)
    for table, rows in given.items():
        if table != SALES:
            wh.append("bronze", table, rows)
    sales = batch_lines(lines, SALES).unionByName(given_lines(given[SALES]))
    wh.overwrite("bronze", SALES, latest_orders(sales).select(given[SALES].columns))
    run_load_silver(wh, {t: wh.table("bronze", t) for t in schemas.TABLE_ORDER}, as_of)
    return current_gold(wh)


def current_gold(wh: Warehouse) -> Gold:
    """The gold tables as silver stands at this moment. They are rebuilt if silver
    has changed since they were written, and read as they are otherwise."""
    known = None
    if wh.exists("gold", "fact_sales"):
        known = {r["key"]: r["value"] for r in wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name('gold', 'fact_sales')}").collect()}.get(STAMP)
    if known != silver_stamp(wh):
        run_publish_gold(wh)
    return gold_from_warehouse(wh)


def extracts_to_gold(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Sales as one flat table for reports, after all extract batches went through
    bronze, silver and gold."""
    lines = read_table(spark, source_dir, "extract_lines").unionByName(read_table(spark, source_dir, "extract_updates"))
    wh = new_warehouse(spark)
    run_extracts_to_gold(wh, given_bronze(spark, source_dir), lines, as_of)
    return wh.table("gold", "sales_report")
