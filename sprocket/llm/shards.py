"""Sharding by a k-d tree over document metadata.

A node of the tree is split at the weighted median of its widest dimension,
until every leaf holds one shard's share of the bytes. The medians are found by
distributed histograms over the keys of the rows, refined until the cut is
fine enough; no node's rows are gathered or sorted in one place.
"""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.settings import ensure_checkpoint_dir

# A key has three parts of this many bits: the value in the dimension, a hash
# of the text, and a hash of the document. So equal texts stay side by side, and
# only a cut inside a large group of them parts the group.
PART_BITS = 20
_BINS_BITS = 15
# A cut may miss the median by this share of a node's bytes.
TOLERANCE = 0.0002


_CUTS = pa.schema([("shard", pa.int32()), ("dimension", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("left", pa.int32()), ("goal", pa.float64()), ("slack", pa.float64()), ("from_key", pa.int64()), ("below", pa.int64())])


def _part(x: Column) -> Column:
    return F.pmod(x, F.lit(1 << PART_BITS))


def kd_shards(docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in a shard of nearly equal size.

    Give the number of shards or the bytes that a shard should hold. Returns
    the id, `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` (from
    0) and `slot` (gapless from 0 in each shard, by id). Dimensions are numeric
    columns; strings count by their hash and nulls as 0. Null texts have no
    bytes and the checksum of an empty text. Repeated rows are placed one by
    one; no rows give an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    types = dict(docs.dtypes)
    value = lambda c: F.crc32(c) if types[c] == "string" else F.col(c)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.array(*(F.coalesce(value(c).cast("double"), F.lit(0.0)) for c in dimensions)).alias("point"),
        (_part(F.xxhash64(body)) * (1 << PART_BITS) + _part(F.xxhash64(id_column, body))).alias("ties"),
        F.lit(0).alias("shard"),
    ).checkpoint()
    if not shards:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, ceil(total / target_bytes))

    open_nodes = {0: shards}
    while open_nodes := {first: count for first, count in open_nodes.items() if count > 1}:
        cuts = _cuts(rows, open_nodes, len(dimensions))
        rows = rows.join(F.broadcast(cuts.select("shard", "dimension", "low", "high", "from_key", "left")), "shard", "left")
        beyond = F.coalesce(_key() >= F.col("from_key"), F.lit(False))
        rows = rows.select("id", "size", "text_crc32", "point", "ties", F.when(beyond, F.col("shard") + F.col("left")).otherwise(F.col("shard")).alias("shard"))
        open_nodes = {k: v for first, count in open_nodes.items() for k, v in ((first, count // 2), (first + count // 2, count - count // 2))}
    return _numbered(rows).withColumnRenamed("id", id_column)


def _key() -> Column:
    """A row's place in its node's widest dimension, unique but for collisions."""
    wide = F.col("high") - F.col("low")
    value = F.element_at("point", F.col("dimension"))
    scaled = F.when(wide > 0, (value - F.col("low")) / wide * ((1 << PART_BITS) - 1)).otherwise(0.0)
    return scaled.cast("long") * (1 << 2 * PART_BITS) + F.col("ties")


def _cuts(rows: DataFrame, nodes: dict[int, int], dimensions: int) -> DataFrame:
    """One row per node: its widest dimension and the key where its right part
    begins. What reaches the driver is a few numbers per node."""
    spark = rows.sparkSession
    spans = [f(F.col("point")[k]).alias(f"{name}{k}") for k in range(dimensions) for name, f in (("low", F.min), ("high", F.max))]
    everywhere = rows.agg(*spans).first()
    scale = [max((everywhere[f"high{k}"] or 0) - (everywhere[f"low{k}"] or 0), 1e-9) for k in range(dimensions)]
    found = []
    for node in rows.where(F.col("shard").isin(*nodes)).groupBy("shard").agg(F.sum("size").alias("bytes"), *spans).collect():
        k = max(range(dimensions), key=lambda k: ((node[f"high{k}"] - node[f"low{k}"]) / scale[k], -k))
        count = nodes[node["shard"]]
        found.append({"shard": node["shard"], "dimension": k + 1, "low": node[f"low{k}"], "high": node[f"high{k}"], "left": count // 2, "goal": node["bytes"] * (count // 2) / count, "slack": node["bytes"] * TOLERANCE, "from_key": 0, "below": 0})
    frame = lambda: spark.createDataFrame(pa.Table.from_pylist(found, _CUTS))
    bits = 3 * PART_BITS
    searching = {c["shard"] for c in found}
    while bits and searching:
        bits -= _BINS_BITS
        step = (F.shiftright(_key() - F.col("from_key"), bits)).alias("bin")
        inside = rows.join(F.broadcast(frame().where(F.col("shard").isin(*searching))), "shard").select("shard", "goal", "below", "size", step).where(F.col("bin").between(0, (1 << _BINS_BITS) - 1))
        sums = inside.groupBy("shard", "goal", "below", "bin").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin")) + F.col("below")
        reached = sums.withColumn("upto", upto).where("upto >= goal").groupBy("shard").agg(F.min(F.struct("bin", "upto", "bytes", "rows")).alias("at"))
        at = {r["shard"]: r["at"] for r in reached.collect()}
        for cut in found:
            if cut["shard"] in searching:
                hit = at[cut["shard"]]
                cut["from_key"] += hit["bin"] << bits
                cut["below"] = hit["upto"] - hit["bytes"]
                if hit["bytes"] <= cut["slack"] or hit["rows"] == 1 or not bits:
                    searching.discard(cut["shard"])
                    # The last bin goes to the side that ends up closer to its goal.
                    if hit["upto"] - cut["goal"] < cut["goal"] - cut["below"]:
                        cut["from_key"] += 1 << bits
    return frame()


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each row's slot: its place in its part of the shard, after the sizes
    of the parts before."""
    order = ["shard", "id", "ties"]
    placed = rows.select("id", "size", "text_crc32", "shard", "ties").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint()
    parts = placed.groupBy("shard", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("shard", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    # At most one row per partition and shard.
    return placed.join(F.broadcast(parts), ["shard", "part"]).select("id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"))
