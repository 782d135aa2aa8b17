"""Dealing rows to shards by a consistent-hash ring with bounded loads.

Every shard owns many small arcs of a ring of cells.  A key's hash gives its
cell, and the shard of that arc is its home.  A shard takes home keys until it
is full; the others continue clockwise to the next shard with room.  Only the
counts of the cells, a fixed number, are needed to plan this: the plan tells
each cell how many of its keys stay and where the rest goes, and rows find
their place by their rank in the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import number_rows, read_table

# Cells of the ring, and arcs that each shard owns on it.
CELLS = 8192
ARCS = 64
# A stored row takes this many bytes beside its text.
ROW_BYTES = 8
SHARDS = 24


def _ring(spark: SparkSession, shards: int, arcs: int) -> DataFrame:
    """The home shard of every cell: that of the next arc end clockwise."""
    ends = (
        spark.range(shards * arcs)
        .select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("arc"))
        .groupBy(F.pmod(F.xxhash64(F.lit("arc"), "shard", "arc"), F.lit(CELLS)).alias("cell"))
        .agg(F.min("shard").alias("shard"))
    )
    # Windows over the ring see a fixed number of cells.
    onward = Window.orderBy("cell").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return spark.range(CELLS).select(F.col("id").alias("cell")).join(ends, "cell", "left").select(
        "cell",
        F.coalesce(F.first("shard", True).over(onward), F.first("shard", True).over(whole)).alias("home"),
    )


def _continue_clockwise(cells: Column, room: Column) -> Column:
    """Who takes the waiting keys: [(from, to, shard, slot)] by their place in the queue.

    Walks the ring twice, so that keys waiting at its end still pass every
    shard.  ``room`` has the free places of each shard.
    """
    start = F.struct(
        F.lit(0).cast("bigint").alias("waiting"), F.lit(0).cast("bigint").alias("served"), room.alias("room"),
        F.array().cast("array<struct<first: bigint, last: bigint, shard: int, first_slot: bigint>>").alias("takes"),
    )

    def visit(state: Column, cell: Column) -> Column:
        free = F.get(state["room"], cell["home"])
        taken = F.least(state["waiting"], free)
        entry = F.struct(
            state["served"].alias("first"), (state["served"] + taken).alias("last"),
            cell["home"].alias("shard"), (cell["capacity"] - free).alias("first_slot"))
        return F.struct(
            (state["waiting"] - taken + cell["leaving"]).alias("waiting"),
            (state["served"] + taken).alias("served"),
            F.when(taken > 0, F.transform(state["room"], lambda r, s: F.when(s == cell["home"], r - taken).otherwise(r)))
            .otherwise(state["room"]).alias("room"),
            F.when(taken > 0, F.concat(state["takes"], F.array(entry))).otherwise(state["takes"]).alias("takes"),
        )

    again = F.transform(cells, lambda c: c.withField("leaving", F.lit(0).cast("bigint")))
    return F.aggregate(F.concat(cells, again), start, visit, lambda state: state["takes"])


def _plan(keys: DataFrame, shards: int, arcs: int) -> DataFrame:
    """A row per cell: its home shard, home slot, the keys that stay, and the takers of those that leave."""
    counts = keys.groupBy("cell").agg(F.count("*").alias("n"))
    ring = _ring(keys.sparkSession, shards, arcs).join(counts, "cell", "left").fillna(0, "n")
    around = Window.orderBy("cell")
    total = F.sum("n").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    earlier = Window.partitionBy("home").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    capacity = F.floor(F.col("total") / shards) + (F.col("home") < F.col("total") % shards).cast("bigint")
    cells = (
        ring.withColumn("total", total)
        .withColumn("capacity", capacity)
        .withColumn("slot", F.least("capacity", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
        .withColumn("staying", F.least("n", F.col("capacity") - F.col("slot")))
        .withColumn("leaving", F.col("n") - F.col("staying"))
        .withColumn("queued", F.coalesce(F.sum("leaving").over(around.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    fields = ["cell", "home", "capacity", "slot", "staying", "leaving", "queued", "total"]
    whole = cells.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("cells"))

    def room(shard: Column) -> Column:
        held = F.aggregate(
            F.filter("cells", lambda c: c["home"] == shard), F.lit(0).cast("bigint"), lambda a, c: a + c["staying"])
        total = F.get("cells", F.lit(0))["total"]
        return F.floor(total / shards) + (shard < total % shards).cast("bigint") - held

    free = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), room)
    walked = whole.withColumn("free", free).withColumn("takes", _continue_clockwise(F.col("cells"), F.col("free")))
    return walked.select("takes", F.inline("cells")).select(
        "cell", "home", "slot", "staying", "queued",
        F.filter("takes", lambda t: (t["last"] > F.col("queued")) & (t["first"] < F.col("queued") + F.col("leaving")))
        .alias("takes"),
    )


def shard_rows(rows: DataFrame, key: list[str], shards: int, *, arcs: int = ARCS) -> DataFrame:
    """Add (shard, slot) to every row; row counts of any two shards differ by one at most.

    Slots count from 0 without a gap.  Adding a shard moves the keys of its
    arcs and those whose shard has become full, not the rest.  Keys may be
    null or repeated; an empty table stays empty.  Columns named shard or slot
    are replaced.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    held = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"),
        F.pmod(F.xxhash64(*key), F.lit(CELLS)).alias("cell"),
        F.xxhash64(F.lit("order"), *key).alias("_order"),
    )
    plan = _plan(rows.select(F.pmod(F.xxhash64(*key), F.lit(CELLS)).alias("cell")), shards, arcs)
    ranked = number_rows(held, "cell", [F.col("_order"), *[F.col("_row")[k] for k in key]], "_rank", cells=8)
    # The plan has one row per cell of the ring.
    placed = ranked.join(F.broadcast(plan), "cell")
    at = F.col("queued") + F.col("_rank") - F.col("staying")
    taker = F.get(F.filter("takes", lambda t: (t["first"] <= at) & (at < t["last"])), F.lit(0))
    stays = F.col("_rank") < F.col("staying")
    return (
        placed.withColumn("_taker", F.when(~stays, taker))
        .withColumn("_at", at)
        .select(
            "_row.*",
            F.when(stays, F.col("home")).otherwise(F.col("_taker.shard")).cast("int").alias("shard"),
            F.when(stays, F.col("slot") + F.col("_rank"))
            .otherwise(F.col("_taker.first_slot") + F.col("_at") - F.col("_taker.first")).alias("slot"),
        )
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of equal row counts, with their sizes and checksums."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
