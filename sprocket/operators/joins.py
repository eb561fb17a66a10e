"""Left lookups with a size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.functions.text import fold

# Rough bytes per value, by Spark type name, for the broadcast size estimate.
_WIDTH = {"bigint": 8, "int": 4, "date": 4, "timestamp_ntz": 8, "double": 8, "boolean": 1}
_STRING_WIDTH = 32
_ROW_OVERHEAD = 16


def _threshold(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    width = _ROW_OVERHEAD + sum(
        _WIDTH.get(f.dataType.simpleString(), _STRING_WIDTH) for f in df.schema.fields
    )
    return rows * width


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast only when the counted size is within the session's
    broadcast threshold; otherwise leave the strategy to the planner, whose
    adaptive execution can still broadcast from measured sizes or split skewed
    partitions of a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fold_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join on text keys equal after ``fold``: unmatched and NULL keys
    keep the left row, repeated right keys multiply it."""
    return left.join(right, fold(left[left_key]) == fold(right[right_key]), "left")


def fold_key(c: str) -> Column:
    return fold(F.col(c))


def join_known_keys(left: DataFrame, right: DataFrame, key: Column, right_key: str, how: str) -> DataFrame:
    """Join (``left`` or ``left_anti``) in which most left rows may lack a key.

    They match nothing, but a shuffle by the key alone would bring all of them to
    one task. So they are spread by their other values. ``right_key`` must not be
    the name of a left column."""
    place = F.when(key.isNull(), F.xxhash64(*left.columns)).otherwise(F.xxhash64(key))
    return left.join(right, (key == F.col(right_key)) & (place == F.xxhash64(right_key)), how)


# Keys holding at least this share of the probe side's rows are spread over salt buckets.
HOT_KEY_SHARE = 0.001

# Probe rows that one task of a shuffled join takes, about.
TASK_ROWS = 500_000

# Probe rows of a hot key that one salt bucket takes.
BUCKET_ROWS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df``'s counted size is within the session's broadcast threshold."""
    limit = _threshold(df)
    return limit > 0 and estimated_bytes(df, df.count()) <= limit


def hot_keys(probe: DataFrame, key: Column, share: float = HOT_KEY_SHARE, total: int | None = None) -> dict:
    """Key values (NULL aside) owning at least ``share`` of the probe rows, with
    their row counts: at most 1/share values, found by one partially aggregated
    pass over the key column."""
    total = probe.count() if total is None else total
    counts = probe.where(key.isNotNull()).groupBy(key.alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    return {r["_hot"]: r["_n"] for r in counts.where(F.col("_n") >= share * total).collect()} if total else {}


def bounded_tasks(probe: DataFrame, rows: int, keys: list[Column], task_rows: int = TASK_ROWS) -> DataFrame:
    """Shuffle the ``rows`` of ``probe`` by the keys of the join that follows, which
    then needs no shuffle of its own. Adaptive execution would merge partitions up
    to a size in bytes, and what later steps group in a task grows with its rows."""
    if rows <= task_rows:
        return probe
    usual = int(probe.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return probe.repartition(max(usual, -(-rows // task_rows)), *keys)


def salt_buckets(hot: dict, bucket_rows: int = BUCKET_ROWS) -> dict[int, list]:
    """The hot keys by the number of buckets they are spread over: enough that no
    bucket holds more than ``bucket_rows`` rows or what the smallest hot key
    has, rounded up to a power of two."""
    size = min([bucket_rows, *hot.values()])
    found: dict[int, list] = {}
    for key, rows in hot.items():
        found.setdefault(1 << (-(-rows // size) - 1).bit_length(), []).append(key)
    return found


def lookup_join(
    probe: DataFrame,
    probe_key: Column,
    lookup: DataFrame,
    lookup_key: str,
    how: str = "left",
    force_shuffle: bool = False,
    extra: Column | None = None,
    counted: DataFrame | None = None,
    spread: list[str] | None = None,
) -> DataFrame:
    """Join a large probe side (the fact) to a lookup table on one key.

    The lookup side is broadcast when its counted size allows. Otherwise both
    sides are shuffled on the key and a salt. The hot keys of the probe side (a
    reseller can own a third of all lines) are spread over as many buckets as
    their counted rows need, and only their lookup rows are copied once per
    bucket; rows with a NULL key match nothing and are spread freely. Every
    probe row still meets every lookup row of its key exactly once, in one join
    that reads the probe side once. ``extra`` narrows the match beyond key
    equality (a validity range, say). ``counted`` is where keys are counted, if
    they can be had more cheaply than from ``probe``. Rows are told apart by the
    ``spread`` columns, or by all of them, which then all have to be computed."""
    cond = probe_key == lookup[lookup_key]
    if not force_shuffle and fits_broadcast(lookup):
        return probe.join(F.broadcast(lookup), cond if extra is None else cond & extra, how)
    # A column of its own, so that the cases below don't each compute it again.
    row = F.col("_row_hash")
    salt = F.when(probe_key.isNull(), row)
    copies = F.lit(1)
    counted = probe if counted is None else counted
    rows = counted.count()
    for buckets, keys in salt_buckets(hot_keys(counted, probe_key, total=rows)).items():
        # Buckets are a power of two. Unlike a remainder this is never NULL, so no
        # filter for it is pushed down, which would compute all of this again.
        salt = salt.when(probe_key.isin(keys), row.bitwiseAND(F.lit(buckets - 1).cast("long")))
        copies = F.when(F.col(lookup_key).isin(keys), F.lit(buckets)).otherwise(copies)
    hashed = probe.withColumn("_row_hash", F.xxhash64(*(spread or probe.columns)))
    salted_probe = hashed.withColumn("_salt", salt.otherwise(0).cast("long")).drop("_row_hash")
    salted_probe = bounded_tasks(salted_probe, rows, [probe_key, F.col("_salt")])
    salted_lookup = lookup.withColumn("_lsalt", F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long") - 1)))
    cond = (probe_key == salted_lookup[lookup_key]) & (F.col("_salt") == F.col("_lsalt"))
    return salted_probe.join(salted_lookup, cond if extra is None else cond & extra, how).drop("_salt", "_lsalt")
