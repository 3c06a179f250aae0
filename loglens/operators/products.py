"""Product requests: extraction from URLs, counts, rankings and catalogue checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.alerts import utc

from loglens.functions.columns import product_category, product_id, product_match, product_path, strip_cr

PRODUCT_KEY = ["product_id", "product_category"]


def with_product(lines: DataFrame, line: str = "value", with_path: bool = False) -> DataFrame:
    """Add ``product_id`` and ``product_category`` of the first product URL in the line.

    The search runs over the whole line, so a referer can supply the product;
    both columns are NULL when the line names no product.  The id stays text.
    """
    m = product_match(strip_cr(line))
    cols = [product_id(m).alias("product_id"), product_category(m).alias("product_category")]
    if with_path:
        cols.append(product_path(m).alias("product_path"))
    return lines.select("*", *cols)


def product_requests(lines: DataFrame, line: str = "value", with_path: bool = False) -> DataFrame:
    """Lines that name a product, whatever their method, status or validity.

    Lines without a product are dropped by a generator over the staged match
    rather than a filter, which the optimizer would push below the
    projection and so run the product pattern twice per row.
    """
    staged = lines.select("*", product_match(strip_cr(line)).alias("_product"))
    fields = [product_id("_product").alias("product_id"), product_category("_product").alias("product_category")]
    if with_path:
        fields.append(product_path("_product").alias("product_path"))
    kept = F.when(F.col("_product").isNotNull(), F.array(F.struct(*fields)))
    return staged.select(*lines.columns, F.inline(kept))


def product_request_counts(requests: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Requests per product key (plus any extra leading ``keys``), as ``request_count``.

    A hash aggregate with map-side partial counts, so a very hot product is
    reduced to one row per input split before the shuffle.
    """
    return requests.groupBy(*(keys or []), *PRODUCT_KEY).agg(F.count(F.lit(1)).alias("request_count"))


def _ranking_order() -> list[F.Column]:
    return [F.col("request_count").desc(), F.col("product_id").asc(), F.col("product_category").asc()]


def top_products(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested keys numbered 1..k; ties go to the smaller id, then category.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and one merge of
    k rows per partition, never a full sort; numbering then runs over k rows.
    """
    order = _ranking_order()
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *PRODUCT_KEY, "request_count")


def top_products_within(counts: DataFrame, group: list[str], k: int, key: list[str] | None = None) -> DataFrame:
    """Rank keys within each group and keep the first ``k``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each split sends at most k rows per group.
    """
    key = key or PRODUCT_KEY
    order = [F.col("request_count").desc(), *[F.col(c).asc() for c in key]]
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def product_report(ranked: DataFrame, data_source: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stamp a ranking with the run date (UTC, yyyy-MM-dd) and the input's label."""
    day = utc(as_of or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_category",
        F.col("request_count").cast("long").alias("request_count"),
        F.lit(day).alias("analysis_date"),
        F.lit(data_source).alias("data_source"),
    )


def with_catalogue(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach the catalogue row of each product request (NULL when unknown).

    A request is known when a catalogue row has ``url_path`` equal to the
    request's product path and the same id text.  The catalogue is a fixed,
    small table; Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    cat = catalogue.select(
        F.col("url_path").alias("_cat_path"),
        F.col("product_id").alias("_cat_id"),
        F.col("category").alias("category"),
    ).dropDuplicates(["_cat_path", "_cat_id"])
    cond = (F.col("product_path") == F.col("_cat_path")) & (F.col("product_id") == F.col("_cat_id"))
    return requests.join(cat, cond, "left").drop("_cat_path", "_cat_id")
