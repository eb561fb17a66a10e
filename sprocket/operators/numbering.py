"""Gap-free surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row to one task. Here
the rows are range-partitioned on the full ordering (Spark samples the bounds,
so ties in a leading column are split by the later ones), sorted inside each
partition and tagged with their position; that state is checkpointed to the
shared folder so positions cannot change between reads. Each partition's
offset is the running total of the sizes of the partitions before it: the
sizes (one number per partition, so bounded by the partition count) are
collected once and applied as literals, so every reader of the numbered rows
computes its key with a plain projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.settings import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def surrogate_key(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Prepend ``name``: 1..N without gaps in the given ascending ``order``.

    Rows equal in every ordering column are interchangeable, so include all
    output columns in ``order`` to make the numbering a function of the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    sizes = dict(
        placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select("_part", "_n").collect()
    )
    if not sizes:
        return placed.select(F.lit(None).cast("long").alias(name), *cols)
    offsets, running = [], 0
    for p in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
    index = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return placed.select((base + index + 1).cast("long").alias(name), *cols)
