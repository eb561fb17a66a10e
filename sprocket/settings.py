"""Warehouse-wide constants and per-run settings."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Run timestamp used when a caller does not pass one.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Longest text value, in characters, that the warehouse tables accept.
TEXT_LIMIT = 50

# Marker for an unknown or unmapped code, distinct from NULL.
UNKNOWN = "na"


def as_of_text(as_of: str | _dt.datetime | _dt.date | None) -> str:
    """Normalise a run timestamp to ``yyyy-MM-dd HH:mm:ss`` text."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, _dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return _dt.datetime.fromisoformat(str(as_of)).strftime("%Y-%m-%d %H:%M:%S")


def as_of_timestamp(as_of=None) -> Column:
    """The run timestamp as a ``timestamp_ntz`` literal, independent of time zones."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def as_of_date(as_of=None) -> Column:
    """The calendar date of the run timestamp as a ``date`` literal."""
    return F.lit(as_of_text(as_of)[:10]).cast("date")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts, streaming progress and versioned tables live below it, so
    they survive the loss of an executor. The setting is read from the session
    and never invented here: a cluster must name a folder every node can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named in the settings."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
