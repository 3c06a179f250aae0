"""Drop lines that an earlier document already holds, without moving the text.

Line hashes are range-partitioned and sorted by document and position, so that
the first occurrence of each line streams past before its repeats.  The result
is one sparse bitmap per document, which the caller applies to its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A line is hot when it makes up more than one line in HOT_SHARE; at most that
# many lines can be, which bounds the table of hot lines that is broadcast.
HOT_SHARE = 1000


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Which lines each document keeps: ``(doc_id, text_hash, keep)``.

    Two lines are equal if they are so after stripping white space at both ends
    and lower-casing A-Z.  Of a line with at least ``min_chars`` characters that
    several documents hold, all occurrences outside the smallest ``doc_id`` go;
    repeats within that document stay.

    ``keep`` maps a block number to the 64 bits of the lines in that block (set:
    kept).  Blocks without a dropped line, and documents without one, are left
    out.  ``text_hash`` tells rows apart that repeat a ``doc_id`` with another
    text; they count as one document.  Rows whose ``doc_id`` is NULL lose
    nothing and make no other document lose a line.
    """
    key = F.btrim(F.translate("line", UPPER, LOWER), F.lit(WHITE_SPACE))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .withColumn("key", key)
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = stored(lines, "line-hashes")

    total = lines.count()
    counts = lines.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
    hot = F.broadcast(counts.where(F.col("n") > total / HOT_SHARE).drop("n"))
    from_hot = lines.join(hot, ["h1", "h2"])

    by_line = Window.partitionBy("h1", "h2").orderBy("doc_id", "pos")
    from_rest = (
        lines.join(hot, ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2")
        .withColumn("first_doc", F.first("doc_id").over(by_line))
    )
    dropped = from_hot.unionByName(from_rest).where(F.col("doc_id") > F.col("first_doc"))

    blocks = dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("block")).agg(
        F.expr("~bit_or(shiftleft(1L, pos % 64))").alias("bits")
    )
    return blocks.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set in ``keep``; all of them where it is NULL."""

    def is_kept(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(keep, F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, i % 64) == 1

    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, is_kept))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` plus the array columns ``lines_before`` and ``lines_after`` (see ``keep_bitmaps``)."""
    bitmaps = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "keep")
    same = (F.col("d.doc_id") == F.col("b.of_doc")) & (F.xxhash64("d.text") == F.col("b.of_text"))
    lines = lines_of(F.col("d.text"))
    return docs.alias("d").join(bitmaps.alias("b"), same, "left").select(
        "d.*", lines.alias("lines_before"), kept_lines(lines, F.col("b.keep")).alias("lines_after")
    )
