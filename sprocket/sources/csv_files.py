"""CSV extract files on storage, read as raw lines.

Spark's CSV reader is used only to split files into lines: the separator is a
control character that never occurs and quoting is off, so every line arrives
unchanged, and ``header`` drops the first line of each file, as the load's
"first row is a header" rule asks. The same parsing rules as for extract lines
held in a table then apply. Blank and whitespace-only lines are skipped by the
reader; line numbers are not known (NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket import schemas
from sprocket.errors import LoadError
from sprocket.sources.extract import accepted_rows, rejected_lines


def read_extract_files(spark: SparkSession, folder: str, pattern: str = "*/*/*.csv") -> DataFrame:
    """Lines of the CSV files matching ``pattern`` below ``folder`` (batch folder /
    source folder / file), as (file_path, line_no, line) with headers removed."""
    return (
        spark.read.option("header", True)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("line STRING")
        .csv(f"{folder.rstrip('/')}/{pattern}")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.lit(None).cast("bigint").alias("line_no"),
            "line",
        )
    )


def csv_ingest(spark: SparkSession, folder: str, table: str, max_errors: int | None = 10) -> DataFrame:
    """Typed rows of every accepted line of ``table``'s extract files below
    ``folder``; raises when more than ``max_errors`` lines of one file are rejected."""
    lines = read_extract_files(spark, folder)
    if max_errors is not None:
        rejected = rejected_lines(lines).where(F.col("file_path").isNotNull())
        source = {t: s for s, t in schemas.SOURCE_FILES.items()}[table]
        files = rejected.where(F.col("file_path").endswith(source)).groupBy("file_path").count().where(F.col("count") > max_errors)
        # The first ten files are enough to name; more may have failed.
        if failed := files.orderBy("file_path").limit(10).collect():
            report = [{"table_name": table, "file_path": r["file_path"], "rejected": r["count"]} for r in failed]
            raise LoadError(f"more than {max_errors} rejected lines in {', '.join(r['file_path'] for r in report)}", report)
    return accepted_rows(lines, table)
