"""What clients look at and buy together: related products, recommendations and the way to the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.columns import product_category, product_id, product_match
from loglens.operators.journeys import product_view_to_cart as view_to_cart, related_products as relate, session_activity
from loglens.operators.parsing import valid_requests
from loglens.operators.products import PRODUCT_KEY
from loglens.operators.recommendations import recommend_products
from loglens.plans._sql import PARSED
from loglens.sources.tables import read_table


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with the product that their URL names, if any."""
    requests = valid_requests(read_table(spark, data_dir, "log_lines")).select("client_ip", "ts", "url", product_match("url").alias("_product"))
    named = F.col("_product")
    return requests.select("client_ip", "ts", "url", product_id(named).alias("product_id"), product_category(named).alias("product_category"))


def related_products(spark: SparkSession, data_dir: str, k: int = 10, gap: str = "30 minutes") -> DataFrame:
    """Per product, the products most often viewed in the same sessions, for a "customers also viewed" box."""
    activity = session_activity(_views(spark, data_dir), PRODUCT_KEY, gap)
    return relate(activity.where("product_id IS NOT NULL"), k)


def product_view_to_cart(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per product, the share of its viewers that go on to the cart or checkout in the same session."""
    in_cart = F.substring_index("url", "?", 1).isin("/cart", "/checkout").alias("in_cart")
    return view_to_cart(session_activity(_views(spark, data_dir).select("*", in_cart), [*PRODUCT_KEY, "in_cart"], gap))


def client_product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per client, products not viewed yet that similar clients view, best first."""
    views = _views(spark, data_dir).where("product_id IS NOT NULL").groupBy("client_ip", *PRODUCT_KEY).agg(F.count(F.lit(1)).alias("views"))
    return recommend_products(views, k)


_SESSIONS = f"""{PARSED},
viewed AS (
  SELECT client_ip, ts, split_part(url, '?', 1) IN ('/cart', '/checkout') AS in_cart,
         NULLIF(regexp_extract(url, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 2), '') AS product_id,
         regexp_extract(url, '/products/([^/?]+)(?:/[^?]+)?[?]id=([0-9]+)', 1) AS product_category
  FROM valid
),
starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM viewed
),
sessions AS (SELECT *, sum(fresh) OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM starts)"""

RELATED_PRODUCTS_SQL = f"""WITH {_SESSIONS},
held AS (SELECT DISTINCT client_ip, session, product_id, product_category FROM sessions WHERE product_id IS NOT NULL),
totals AS (SELECT product_id, product_category, count(*) AS total FROM held GROUP BY ALL),
pairs AS (
  SELECT a.product_id, a.product_category, b.product_id AS related_id, b.product_category AS related_category, count(*) AS session_count
  FROM held a JOIN held b USING (client_ip, session)
  WHERE (a.product_id, a.product_category) <> (b.product_id, b.product_category) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, product_category ORDER BY session_count DESC, related_id, related_category) AS rank FROM pairs
)
SELECT product_id, product_category, CAST(rank AS INTEGER) AS rank, related_id, related_category, session_count, session_count / total AS session_share
FROM ranked JOIN totals USING (product_id, product_category) WHERE rank <= 10"""

PRODUCT_VIEW_TO_CART_SQL = f"""WITH {_SESSIONS},
carts AS (SELECT client_ip, session, max(ts) AS cart_ts FROM sessions WHERE in_cart GROUP BY ALL),
clients AS (
  SELECT product_id, product_category, client_ip, bool_or(coalesce(cart_ts >= ts, false)) AS went_on
  FROM sessions LEFT JOIN carts USING (client_ip, session) WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, product_category, count(*) AS viewer_count, count(*) FILTER (WHERE went_on) AS cart_client_count,
       count(*) FILTER (WHERE went_on) / count(*) AS cart_share
FROM clients GROUP BY ALL"""
