"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often its words enter the mix. Of all rates
that meet the word targets, those with the least relative entropy to the corpus
as it is are exponential tilts, one factor for each group that a document
belongs to. Newton steps on the convex dual find the factors. They run on sums
over groups, so the documents are read once for all of them. The rates are then
rounded into whole copies, evenly over short and long documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.operators import lookup_join
from sprocket.settings import ensure_checkpoint_dir

MOST_COPIES = 3
# Each margin's sums come this close to their targets, as a share.
TOLERANCE = 1e-6
MAX_ROUNDS = 50
# Documents of one group and length are ordered by a key of so many bits, which
# is searched in steps of half as many.
KEY_BITS = 20
# About so many documents of each length may fill what the others leave open.
FILLERS = 8


def share_out(groups: DataFrame, size: str, weight: str, most: float = MOST_COPIES) -> DataFrame:
    """Add `target`: all sizes together, shared by weight. A target stops at
    `most` times its group's size; the rest is shared again among the others."""
    room = F.col(size) * most
    total = groups.agg(F.sum(size)).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col(weight) * level >= room if before is not None else F.lit(False)
        left = groups.agg(F.sum(F.when(full, room)).alias("full"), F.sum(F.when(~full, F.col(weight))).alias("weights")).first()
        if not left["weights"]:
            break
        before, level = level, (total - (left["full"] or 0)) / left["weights"]
    return groups.withColumn("target", F.least(F.col(weight) * F.lit(float(level)), room).cast("double"))


def _rate(most: float) -> Column:
    return F.least(F.exp("tilt"), F.lit(float(most)))


def tilted_rates(cells: DataFrame, targets: dict[str, DataFrame], most: float = MOST_COPIES) -> DataFrame:
    """Add `rate` to cells: rows with a value for each margin and their `size`.

    Each margin in turn takes a Newton step towards its targets: the logarithm
    of what is missing, over the share of words whose rate can still move.
    """
    columns = cells.columns
    for margin, wanted in targets.items():
        wanted = wanted.select(F.col(margin).alias("level"), F.col("target").alias(f"{margin}_target"))
        cells = cells.join(wanted, F.col(margin).eqNullSafe(F.col("level")), "left").drop("level")
    cells = cells.withColumn("tilt", F.lit(0.0)).checkpoint()
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumn("missing", F.lit(0.0))
        for margin in targets:
            level = Window.partitionBy(margin)
            own = F.col("size") * _rate(most)
            words, free = F.sum(own).over(level), F.sum(F.when(F.exp("tilt") < most, own)).over(level)
            cells = cells.withColumns({"words": F.nullif(words, F.lit(0.0)), "free": F.nullif(free, F.lit(0.0))})
            missing = F.coalesce(F.ln(F.greatest(F.lit(1e-9), f"{margin}_target") / F.col("words")), F.lit(0.0))
            missing = F.when(F.col(f"{margin}_target").isNotNull(), missing).otherwise(0.0)
            step = missing * F.coalesce(F.col("words") / F.col("free"), F.lit(1.0))
            cells = cells.withColumns({"tilt": F.col("tilt") + step, "missing": F.greatest("missing", F.abs(missing))}).drop("words", "free")
        cells = cells.checkpoint()
        if (cells.agg(F.max("missing")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.select(*columns, F.round(_rate(most), 9).alias("rate"))


def _rounding(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """For each bucket, the documents of like length in a cell: the whole copies
    of all, the key below which each gets one more, and the marks of others
    that do."""
    sums = rows.groupBy("bucket").agg(F.first("cell").alias("cell"), F.sum("size").alias("all"), F.count("*").alias("rows")).join(cells.select("cell", "rate"), "cell")
    part = F.col("rate") - F.floor("rate")
    found = sums.select("bucket", "cell", "rows", F.floor("rate").alias("whole"), (F.col("all") * part).alias("goal"), F.lit(0).alias("until"), F.lit(0).cast("long").alias("below")).checkpoint()
    for bits in (KEY_BITS // 2, 0):
        step = F.shiftright(F.col("key") - F.col("until"), bits)
        inside = lookup_join(rows.select("bucket", "key", "size"), F.col("bucket"), found.select(F.col("bucket").alias("own"), "until", "goal", "below"), "own")
        bins = inside.withColumn("bin", step).where(F.col("bin").between(0, (1 << KEY_BITS // 2) - 1)).groupBy("bucket", "goal", "below", "bin").agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("bucket").orderBy("bin")) + F.col("below")
        hit = bins.withColumn("upto", upto).where("upto > goal").groupBy("bucket").agg(F.min(F.struct("bin", "upto", "size")).alias("hit"))
        found = found.join(hit, "bucket", "left").select(
            "bucket", "cell", "rows", "whole", "goal",
            (F.col("until") + F.shiftleft(F.coalesce(F.col("hit.bin"), F.lit(0)), bits)).alias("until"),
            F.coalesce(F.col("hit.upto") - F.col("hit.size"), "below").alias("below"),
        ).checkpoint()

    # What is left open is filled with single documents, longest first.
    reach = F.col("until") + F.ceil((1 << KEY_BITS) * FILLERS / F.col("rows"))
    nearby = found.where("goal > 0").select(F.col("bucket").alias("own"), F.col("until").alias("first"), reach.alias("last"))
    near = lookup_join(rows, F.col("bucket"), nearby, "own", how="inner").where("size > 0 and key >= first and key < last")
    near = near.groupBy("cell", "mark").agg(F.sum("size").alias("size")).groupBy("cell").agg(F.reverse(F.array_sort(F.collect_list(F.struct("size", "mark")))).alias("near"))
    open_words = found.groupBy("cell").agg(F.sum(F.col("goal") - F.col("below")).alias("open"))
    start = F.struct(F.col("open").alias("open"), F.lit([]).cast("array<bigint>").alias("marks"))

    def fill(state: Column, doc: Column) -> Column:
        taken = F.struct((state["open"] - doc["size"]).alias("open"), F.array_append(state["marks"], doc["mark"]).alias("marks"))
        return F.when(doc["size"] <= state["open"], taken).otherwise(state)

    fillers = near.join(open_words, "cell").select("cell", F.aggregate("near", start, fill)["marks"].alias("fillers"))
    return found.join(fillers, "cell", "left").select(F.col("bucket").alias("own"), "whole", F.when(F.col("goal") > 0, F.col("until")).otherwise(0).alias("until"), "fillers").checkpoint()


def mix(docs: DataFrame, targets: dict[str, DataFrame], size: str = "size", id_column: str = "doc_id", most: int = MOST_COPIES) -> DataFrame:
    """The rows of `docs` with `copies`: how often each enters the mix.

    `targets` has for each margin, a column of `docs`, a table of its values and
    their `target` words; values without one stay free. The words of each value
    come as close to its target as whole documents allow, if the margins don't
    contradict each other. No document has more than `most` copies. The same
    rows get the same copies in every run. `docs` is read several times.

    Null is a value like any other. A null size counts as none. Rows that repeat
    id, size and margins are treated alike. A column named `copies` is replaced;
    no rows give an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("copies")
    words = F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long"))
    cell = F.xxhash64(*(F.coalesce(F.col(m).cast("string"), F.lit("\0null")) for m in targets))
    # Margins get names of their own, which no column of `docs` can clash with.
    names = {m: f"margin{k}" for k, m in enumerate(targets)}
    cells = docs.groupBy(cell.alias("cell"), *(F.col(m).alias(name) for m, name in names.items())).agg(F.sum(words).alias("size")).checkpoint()
    wanted = {name: targets[m].select(F.col(m).alias(name), "target") for m, name in names.items()}
    rates = tilted_rates(cells, wanted, most)

    mark = F.xxhash64(F.col(id_column), words, cell)
    key = F.pmod(F.shiftright(mark, 20), F.lit(1 << KEY_BITS)).cast("int").alias("key")
    # Lengths are alike if they have as many binary digits.
    bucket = F.xxhash64(cell, F.length(F.bin(words))).alias("bucket")
    rows = docs.select(cell.alias("cell"), bucket, key, mark.alias("mark"), words.alias("size"))
    placed = docs.select(F.struct(*docs.columns).alias("row"), bucket, key, mark.alias("mark"))
    found = lookup_join(placed, F.col("bucket"), _rounding(rows, rates), "own")
    more = (F.col("key") < F.col("until")) | F.coalesce(F.array_contains("fillers", F.col("mark")), F.lit(False))
    return found.select("row.*", (F.col("whole") + more.cast("long")).cast("int").alias("copies"))
