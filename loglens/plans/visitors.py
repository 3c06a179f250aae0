"""Who sends the shop's requests, how fast, and from which pages they come.

A request is a line that matches the access-line pattern and whose time
parses; every such line counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import floor_time, logged_referer, product_category, product_id, product_match
from loglens.operators.parsing import valid_requests
from loglens.operators.traffic import peak_rates
from loglens.plans._sql import PARSED, utc
from loglens.sources.tables import read_table

# The quoted referer one space after the size; NULL for a line without one.
REFERERS = PARSED + r""",
logged AS (
  SELECT *, CASE WHEN regexp_matches(value, '^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+ [^\s"]+" [0-9]{3} (?:[0-9]+|-) "[^"]*"')
                 THEN regexp_extract(value, '^\S+ \S+ \S+ \[[^\]]+\] "\S+ \S+ [^\s"]+" [0-9]{3} (?:[0-9]+|-) "([^"]*)"', 1) END AS referer,
         NULLIF(regexp_extract(url, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 0), '') AS product
  FROM valid
)"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(read_table(spark, data_dir, "log_lines"))


def client_peak_rates(spark: SparkSession, data_dir: str, span: str = "1 minute") -> DataFrame:
    """The most requests each client ever sent within ``span``, to set a rate limit that spares real visitors."""
    return peak_rates(_requests(spark, data_dir).select("client_ip", "ts"), span)


CLIENT_PEAK_RATES_SQL = f"""WITH {PARSED},
spans AS (SELECT client_ip, ts, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM valid)
SELECT client_ip, count(*) AS request_count, max(n) AS peak_requests, {utc('arg_min(ts, (-n, ts))')} AS peak_start
FROM spans GROUP BY client_ip"""


def crawler_clients(
    spark: SparkSession, data_dir: str, min_per_hour: float = 10, min_products: int = 50, min_missing_referers: float = 0.5
) -> DataFrame:
    """Clients that ask for many pages an hour, many products and mostly without a referer.

    The rate counts only hours in which the client sent anything.  A client whose lines hold
    no referer field at all counts as one that never sends any.
    """
    requests = _requests(spark, data_dir).select(
        "client_ip", floor_time("ts", 3600).alias("hour"), product_match("url").alias("product"), logged_referer("value").alias("referer")
    )
    clients = requests.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("request_count"),
        (F.count(F.lit(1)) / F.count_distinct("hour")).alias("requests_per_hour"),
        F.count_distinct("product").alias("product_url_count"),
        F.coalesce(F.avg(F.col("referer").isin("", "-").cast("double")), F.lit(1.0)).alias("missing_referer_share"),
    )
    return clients.where(
        (F.col("requests_per_hour") >= min_per_hour)
        & (F.col("product_url_count") >= min_products)
        & (F.col("missing_referer_share") >= min_missing_referers)
    )


CRAWLER_CLIENTS_SQL = f"""WITH {REFERERS}
SELECT client_ip, count(*) AS request_count, count(*) / count(DISTINCT epoch_us(ts) // 3600000000) AS requests_per_hour,
       count(DISTINCT product) AS product_url_count,
       coalesce(avg(CASE WHEN referer IN ('', '-') THEN 1.0 WHEN referer IS NOT NULL THEN 0.0 END), 1.0) AS missing_referer_share
FROM logged GROUP BY client_ip
HAVING requests_per_hour >= 10 AND product_url_count >= 50 AND missing_referer_share >= 0.5"""


def referer_product_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, requests that come from another product's page, directly, from elsewhere, or with no referer logged."""
    named = _requests(spark, data_dir).select(product_match("url").alias("product"), logged_referer("value").alias("referer")).where("product IS NOT NULL")
    came = named.select(
        product_id(F.col("product")).alias("product_id"),
        product_category(F.col("product")).alias("product_category"),
        "referer",
        product_match("referer").alias("_from"),
    )
    another = (product_id(F.col("_from")) != F.col("product_id")) | (product_category(F.col("_from")) != F.col("product_category"))
    way = F.when(F.col("referer").isNull(), "unlogged").when(F.col("referer").isin("", "-"), "direct").when(another, "product").otherwise("other")
    return (
        came.withColumn("way", way)
        .groupBy("product_id", "product_category")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(F.col("way") == "product").alias("from_product_count"),
            F.count_if(F.col("way") == "direct").alias("direct_count"),
            F.count_if(F.col("way") == "other").alias("other_count"),
            F.count_if(F.col("way") == "unlogged").alias("unlogged_count"),
        )
    )


REFERER_PRODUCT_PATHS_SQL = rf"""WITH {REFERERS},
came AS (
  SELECT regexp_extract(product, '[?]id=([0-9]+)$', 1) AS product_id, regexp_extract(product, '/products/([^/?]+)', 1) AS product_category, referer,
         regexp_extract(referer, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', ['category', 'id']) AS f
  FROM logged WHERE product IS NOT NULL
)
SELECT product_id, product_category, count(*) AS request_count,
       count(*) FILTER (WHERE f.id <> '' AND (f.id <> product_id OR f.category <> product_category)) AS from_product_count,
       count(*) FILTER (WHERE referer IN ('', '-')) AS direct_count,
       count(*) FILTER (WHERE referer NOT IN ('', '-') AND (f.id = '' OR (f.id = product_id AND f.category = product_category))) AS other_count,
       count(*) FILTER (WHERE referer IS NULL) AS unlogged_count
FROM came GROUP BY ALL"""
