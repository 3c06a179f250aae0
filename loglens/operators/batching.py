"""Tumbling count windows: cut the log into batches of a fixed number of lines.

This is the line-count detector: lines are taken in file order (file path,
then line number), every line takes a slot (junk and blank lines included),
and thresholds apply per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.columns import http11_status, strip_cr
from loglens.operators.alerts import Rule, code_count_columns
from loglens.operators.numbering import number_in_order


# Lines per numbering block: the most one task numbers at a time.
LINES_PER_BLOCK = 1 << 20


def assign_batches(lines: DataFrame, size: int = 10, block_lines: int = LINES_PER_BLOCK) -> DataFrame:
    """Number lines in file order (``line_index``) and add ``batch_number``.

    ``batch_number = (line_index - 1) div size + 1``; every batch but the last
    holds exactly ``size`` lines.  Lines are numbered in blocks of
    ``block_lines`` line numbers per file, so one huge file is spread over
    many tasks.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    block = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long")
    numbered = number_in_order(
        lines, [F.col("file_path").asc(), F.col("line_no").asc()], "line_index", [F.col("file_path"), block]
    )
    batch = F.floor((F.col("line_index") - 1) / F.lit(size)).cast("long") + 1
    return numbered.withColumn("batch_number", batch)


def with_http11_status(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status``: three digits after ``HTTP/1.1"``, else NULL."""
    return lines.withColumn("status", http11_status(strip_cr(value)))


def error_requests(lines: DataFrame, codes: list[int], value: str = "value") -> DataFrame:
    """Lines whose detector-read status is one of ``codes``, with that ``status``."""
    return with_http11_status(lines, value).where(F.col("status").isin(codes))


def batch_counts(batched: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per batch: ``line_count``, ``has_errors`` and one count column per rule.

    The rule columns (``_n<code>``) turn into one row per rule with
    ``explode_rule_counts``.
    """
    codes = [r.error_code for r in rules]
    return batched.groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        (F.count_if(F.col("status").isin(codes)) > 0).alias("has_errors"),
        *code_count_columns(rules),
    )


def error_counts_by_batch(batched: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per batch and watched code present in it; no row for a zero."""
    codes = [r.error_code for r in rules]
    return (
        batched.where(F.col("status").isin(codes))
        .groupBy("batch_number", F.col("status").alias("error_code"))
        .agg(F.count(F.lit(1)).alias("error_count"))
    )


def batch_summary(batched: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per batch, clean ones included: size and whether a watched error occurred."""
    codes = [r.error_code for r in rules]
    return batched.groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        (F.count_if(F.col("status").isin(codes)) > 0).alias("has_errors"),
    )
