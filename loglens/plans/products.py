"""Product queries: which products are requested, how often, and where.

A product request is any line holding a product URL (``/products/<category>
[/<type>]?id=<digits>``), whatever its method, status or validity; the id is
kept as text and the category is the first path segment.  Each function takes
a Spark session and a folder of ``<table>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parsing import valid_requests
from loglens.operators.products import (
    PRODUCT_KEY,
    product_request_counts as count_by_product,
    product_requests,
    top_products as rank_top_products,
    top_products_within,
    with_catalogue,
    with_product,
)
from loglens.functions.columns import utc_date
from loglens.plans._sql import PARSED, PRODUCTS, utc
from loglens.sources.tables import read_table
from loglens.sources.workspace import checkpoint_root


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def product_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line naming a product, with the id and category from its URL."""
    return product_requests(_log(spark, data_dir)).select("file_path", "line_no", *PRODUCT_KEY)


PRODUCT_REQUEST_LINES_SQL = f"""WITH {PRODUCTS}
SELECT file_path, line_no, product_id, product_category FROM products"""


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines and product-request lines, counted in one pass; one row, zeros when empty."""
    lines = with_product(_log(spark, data_dir))
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("product_id").alias("product_request_count"),
    )


LINE_COUNTS_SQL = f"""WITH {PRODUCTS}
SELECT (SELECT count(*) FROM log_lines) AS line_count, (SELECT count(*) FROM products) AS product_request_count"""


def product_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (product_id, product_category) over the whole log, every key included."""
    return count_by_product(product_requests(_log(spark, data_dir)))


PRODUCT_REQUEST_COUNTS_SQL = f"""WITH {PRODUCTS}
SELECT product_id, product_category, count(*) AS request_count FROM products GROUP BY 1, 2"""


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most requested products over the whole log, ranked 1..k."""
    return rank_top_products(count_by_product(product_requests(_log(spark, data_dir))), k)


TOP_PRODUCTS_SQL = f"""WITH {PRODUCTS},
counts AS (SELECT product_id, product_category, count(*) AS request_count FROM products GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, product_id, product_category) AS INTEGER) AS rank,
       product_id, product_category, request_count
FROM counts ORDER BY request_count DESC, product_id, product_category LIMIT 10"""


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each URL category, the ``k`` most requested ids (ties to the smaller id)."""
    counts = count_by_product(product_requests(_log(spark, data_dir)))
    ranked = top_products_within(counts, ["product_category"], k, key=["product_id"])
    return ranked.select("product_category", F.col("rank").cast("int").alias("rank"), "product_id", "request_count")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {PRODUCTS},
counts AS (SELECT product_category, product_id, count(*) AS request_count FROM products GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY request_count DESC, product_id) AS rn FROM counts)
SELECT product_category, CAST(rn AS INTEGER) AS rank, product_id, request_count FROM ranked WHERE rn <= 3"""


def top_products_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day of the request time, the ``k`` most requested products (valid lines only)."""
    requests = product_requests(valid_requests(_log(spark, data_dir)))
    counts = count_by_product(requests.withColumn("request_date", utc_date("ts")), ["request_date"])
    ranked = top_products_within(counts, ["request_date"], k)
    return ranked.select("request_date", F.col("rank").cast("int").alias("rank"), *PRODUCT_KEY, "request_count")


TOP_PRODUCTS_BY_DAY_SQL = f"""WITH {PARSED},
vp AS (
  SELECT CAST({utc('ts')} AS DATE) AS request_date,
         regexp_extract(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 2) AS product_id,
         regexp_extract(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 1) AS product_category
  FROM valid WHERE regexp_matches(value, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)')
),
counts AS (SELECT request_date, product_id, product_category, count(*) AS request_count FROM vp GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY request_count DESC, product_id, product_category) AS rn FROM counts)
SELECT request_date, CAST(rn AS INTEGER) AS rank, product_id, product_category, request_count FROM ranked WHERE rn <= 10"""


def catalog_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product requests per catalogue category; NULL collects requests the catalogue lacks.

    Makeup URLs name only the product type, so the category comes from the
    catalogue row matching the URL path and id, not from the URL.
    """
    requests = product_requests(_log(spark, data_dir), with_path=True)
    known = with_catalogue(requests, read_table(spark, data_dir, "catalog_products"))
    return known.groupBy("category").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("product_path", "product_id").alias("product_count"),
    )


CATALOG_CATEGORY_ROLLUP_SQL = f"""WITH {PRODUCTS},
cat AS (SELECT DISTINCT url_path, product_id, category FROM catalog_products),
j AS (SELECT p.*, c.category FROM products p LEFT JOIN cat c ON c.url_path = p.product_path AND c.product_id = p.product_id)
SELECT category, count(*) AS request_count, count(DISTINCT (product_path, product_id)) AS product_count FROM j GROUP BY 1"""


def unknown_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested product paths and ids that the catalogue does not know, with error counts.

    ``error_count`` counts lines whose status read after ``HTTP/1.1"`` is 400
    or above.  Ids compare as text, so a zero-padded id is unknown.
    """
    from loglens.functions.columns import http11_status, strip_cr

    requests = product_requests(_log(spark, data_dir), with_path=True)
    catalogue = read_table(spark, data_dir, "catalog_products").select(
        F.col("url_path").alias("product_path"), "product_id"
    )
    unknown = requests.join(catalogue, ["product_path", "product_id"], "left_anti")
    status = http11_status(strip_cr("value"))
    return unknown.groupBy("product_path", "product_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(status >= 400).alias("error_count"),
    )


UNKNOWN_PRODUCT_REQUESTS_SQL = f"""WITH {PRODUCTS}
SELECT product_path, product_id, count(*) AS request_count,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(value, 'HTTP/1[.]1"\\s+([0-9]{{3}})', 1) AS INTEGER) >= 400) AS error_count
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM catalog_products c WHERE c.url_path = p.product_path AND c.product_id = p.product_id)
GROUP BY 1, 2"""


def approx_top_products(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy hitters: product keys holding at least ``phi`` of all product requests.

    Every key at or above ``phi * N`` is reported and none below
    ``(phi - eps) * N``, with ``est_count`` within ``eps * N`` of the true count.
    The counts here are exact (so the bounds hold with no slack): the map-side
    partial aggregate already reduces each split to one row per key, which
    costs less than merging per-split frequency sketches for a key space the
    size of a product catalogue.  ``N`` is one scalar aggregate over the
    checkpointed counts.
    """
    if not 0.0 < eps < phi <= 1.0:
        raise ValueError("need 0 < eps < phi <= 1")
    checkpoint_root(spark)
    # One pass over the log: the per-key counts (one row per product key) are
    # written once to the checkpoint folder; the total and the filter read them.
    counts = count_by_product(product_requests(_log(spark, data_dir))).checkpoint(eager=True)
    total = counts.agg(F.sum("request_count")).first()[0] or 0
    return counts.where(F.col("request_count") >= F.lit(phi * total)).select(
        *PRODUCT_KEY, F.col("request_count").alias("est_count")
    )


APPROX_TOP_PRODUCTS_SQL = f"""WITH {PRODUCTS},
counts AS (SELECT product_id, product_category, count(*) AS request_count FROM products GROUP BY 1, 2)
SELECT product_id, product_category, request_count AS est_count FROM counts
WHERE request_count >= 0.01 * (SELECT count(*) FROM products)"""
