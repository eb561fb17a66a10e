"""Read the raw extracts as typed tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a source
folder. Columns are selected and cast to the declared bronze schema, so a scan
reads only the columns a job asks for and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket import schemas

# Rows of a large table that one task takes.
TASK_ROWS = 500_000


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any table below ``source_dir``, as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the six raw extracts, read with its declared schema (no schema
    inference pass over the files) in the declared column order."""
    df = spark.read.schema(schemas.struct(schemas.BRONZE[name])).parquet(table_path(source_dir, name))
    return df.select(*[F.col(c) for c, _ in schemas.BRONZE[name]])


def read_evenly(spark: SparkSession, source_dir: str, name: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Like ``read_bronze``, but dealt to tasks of about ``task_rows`` rows each.

    What a task groups before a shuffle grows with the rows that it reads, and a
    file or row group of any size may come as one split. Rows are dealt by their
    place in the file, so no value that many rows share fills one task."""
    df = read_bronze(spark, source_dir, name)
    tasks = -(-df.count() // task_rows)
    return df.repartition(tasks, F.col("_metadata.row_index")) if tasks > 1 else df


def table_scan(spark: SparkSession, name: str, cols: list[str] | None = None) -> DataFrame:
    """A catalog table or view by two- or three-part name, all columns or some;
    the selection reaches the scan, so only those columns are read."""
    df = spark.table(name)
    return df.select(*cols) if cols else df
