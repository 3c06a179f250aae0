"""Cut a corpus into shards of equal bytes with a k-d tree over its metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

# Metadata values and tie-breaks are mapped to this many steps each.
STEPS = 65536


def _scaled(frame: DataFrame, dims: list[str]) -> list[Column]:
    """Each dimension as 0 to STEPS - 1: numbers by range, anything else by hash; NULL is 0."""
    numbers = [c for c in dims if frame.schema[c].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double")]
    ends = frame.agg(*[f(F.col(c).cast("double")).alias(f.__name__ + c) for c in numbers for f in (F.min, F.max)]).first() if numbers else {}
    out = []
    for c in dims:
        if c in numbers:
            low, high = ends["min" + c] or 0.0, ends["max" + c] or 0.0
            value = (F.col(c).cast("double") - low) / ((high - low) or 1.0) * (STEPS - 1)
        else:
            value = F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(STEPS))
        out.append(F.coalesce(value.cast("int"), F.lit(0)))
    return out


def _cuts(rows: DataFrame, bins: Column, before: Column) -> DataFrame:
    """Per node the bin in which the running weight reaches ``want``, and the weight before it.

    A node has at most STEPS bins, however many rows there are.
    """
    running = Window.partitionBy("node").orderBy("bin")
    sums = rows.groupBy("node", "want", bins.alias("bin"), before.alias("base")).agg(F.sum("weight").alias("w"))
    sums = sums.withColumn("upto", F.col("base") + F.sum("w").over(running))
    return sums.where(F.col("upto") >= F.col("want")).groupBy("node").agg(F.min(F.struct("bin", F.expr("upto - w").alias("base"), "upto")).alias("cut"))


def kd_tree_shards(frame: DataFrame, dims: list[str], weight: str, leaves: int) -> DataFrame:
    """Add ``shard`` (0 to ``leaves`` - 1) so that the shards' sums of ``weight`` are near equal.

    Starting with all rows as one node, every node that still stands for several
    leaves is cut at a weighted median (at the matching quantile for an odd number
    of leaves) of the dimension in which its rows spread widest.  Weights are
    summed in Spark by metadata value, then by hash within the value where the cut
    falls; so a value that a third of all rows share is cut like any other.  Only
    the cuts, one a node, reach the driver.

    ``row_id`` must be a column that tells rows apart; rows with equal ``row_id``
    stay together.  NULL metadata sorts first, NULL weights count as nothing.
    """
    spark = frame.sparkSession
    axes = [f"_axis{i}" for i in range(len(dims))]
    rows = frame.select(
        "*",
        *[c.alias(a) for c, a in zip(_scaled(frame, dims), axes)],
        F.pmod(F.xxhash64("row_id"), F.lit(STEPS)).cast("int").alias("_tie"),
        F.lit(0).alias("node"),
    ).withColumn("weight", F.coalesce(F.col(weight), F.lit(0)).cast("long"))
    size = {0: leaves}  # leaves below each node; a node is named by its first leaf
    while any(k > 1 for k in size.values()):
        spread = rows.groupBy("node").agg(F.sum("weight").alias("total"), *[(F.max(a) - F.min(a)).alias(a) for a in axes]).collect()
        plan = [
            (r["node"], max(range(len(axes)), key=lambda i: r[axes[i]]), r["total"] * (size[r["node"]] // 2) / size[r["node"]])
            for r in spread
            if size[r["node"]] > 1
        ]
        if not plan:
            break
        nodes = F.broadcast(spark.createDataFrame(plan, "node int, axis int, want double"))
        along = F.element_at(F.array(*axes), F.col("axis") + 1)
        open_rows = rows.join(nodes, "node").withColumn("at", along)
        coarse = F.broadcast(_cuts(open_rows, F.col("at"), F.lit(0)))
        inside = open_rows.join(coarse, "node").where(F.col("at") == F.col("cut.bin"))
        fine = _cuts(inside, F.col("_tie"), F.col("cut.base")).withColumnRenamed("cut", "fine")
        # The bin that crosses the quantile goes to the side that it overshoots less.
        cuts = [
            (node, axis, r["cut"]["bin"], r["fine"]["bin"] + (r["fine"]["upto"] - want <= want - r["fine"]["base"]), node + size[node] // 2)
            for node, axis, want in plan
            for r in found.get(node, [])
        ] if (found := _by_node(coarse.join(fine, "node").collect())) else []
        if not cuts:
            break
        table = F.broadcast(spark.createDataFrame(cuts, "node int, axis int, cut int, tie int, upper int"))
        above = (F.col("at") > F.col("cut")) | ((F.col("at") == F.col("cut")) & (F.col("_tie") >= F.col("tie")))
        rows = (
            rows.join(table, "node", "left")
            .withColumn("at", along)
            .withColumn("node", F.when(above, F.col("upper")).otherwise(F.col("node")))
            .drop("axis", "cut", "tie", "upper", "at")
        )
        for node, k in list(size.items()):
            if k > 1:
                size[node], size[node + k // 2] = k // 2, k - k // 2
    return rows.withColumnRenamed("node", "shard").drop("weight", "_tie", *axes)


def _by_node(rows: list) -> dict[int, list]:
    return {r["node"]: [r] for r in rows}


def number_in_shard(frame: DataFrame, rows_per_block: int = 100_000) -> DataFrame:
    """Add ``slot``: 0, 1, ... within each shard, without sorting a shard in one task.

    Rows are numbered in blocks of about ``rows_per_block`` rows; a block starts
    where those before it end.
    """
    blocks = max(1, frame.count() // rows_per_block)
    rows = frame.withColumn("_block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)))
    sizes = rows.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_block").orderBy("row_id")
    return (
        rows.join(starts, ["shard", "_block"])
        .withColumn("slot", (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_block", "_start")
    )


def shard_documents(docs: DataFrame, leaves: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Assign every document to a shard: ``(doc_id, size, text_crc32, shard, slot)``.

    A document's ``size`` is its UTF-8 bytes plus 16 for its id and length.  The
    tree has ``leaves`` shards, or as many as hold ``target_bytes`` each.  It cuts
    by length, source and language.
    """
    narrow = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        "n_chars",
        "source",
        "lang",
    ).withColumn("row_id", F.xxhash64("doc_id", "size", "text_crc32"))
    narrow = stored(narrow, "shard-metadata")
    if leaves is None:
        leaves = max(1, -(-(narrow.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    sharded = stored(kd_tree_shards(narrow, ["n_chars", "source", "lang"], "size", leaves), "shards")
    return number_in_shard(sharded).select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
