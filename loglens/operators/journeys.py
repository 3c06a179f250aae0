"""What clients do within a session: products looked at together, and the way to the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.columns import floor_time
from loglens.operators.products import PRODUCT_KEY
from loglens.operators.traffic import interval_seconds
from loglens.sources.sinks import kept

SESSION = ["client_ip", "session"]


def session_activity(requests: DataFrame, keys: list[str], gap: str = "30 minutes") -> DataFrame:
    """When each session first and last did what ``keys`` tell: ``client_ip``, ``session``, keys, ``first_ts``, ``last_ts``.

    A session ends where a client pauses for ``gap`` or longer; ``session`` numbers those of a client.  Time is
    cut into slots as long as ``gap``, so all requests of a client in one slot belong together.  Requests shrink
    to a row per client, slot and keys before they are shuffled, and only slots are put in order: no task holds
    the requests of a busy client.
    """
    seconds = interval_seconds(gap)
    parts = requests.groupBy("client_ip", floor_time("ts", seconds).alias("_slot"), *keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    parts = kept(parts, "session-activity")
    slots = parts.groupBy("client_ip", "_slot").agg(F.min("first_ts").alias("_first"), F.max("last_ts").alias("_last"))
    in_order = Window.partitionBy("client_ip").orderBy("_slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = slots.select("client_ip", "_slot", F.coalesce(pause >= seconds * 1_000_000, F.lit(True)).cast("long").alias("_new"))
    numbered = starts.select("client_ip", "_slot", F.sum("_new").over(in_order).alias("session"))
    return parts.join(numbered, ["client_ip", "_slot"]).groupBy(*SESSION, *keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def related_products(views: DataFrame, k: int = 10, block: int = 200) -> DataFrame:
    """For each product the ``k`` others that most sessions hold with it; ``views`` has a row per session and product.

    Sessions with many products, such as a crawler's, are paired in blocks of about ``block`` products, so that
    their pairs spread over tasks; each pair is counted once, and partly before the shuffle.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*SESSION))
    products = views.select(*SESSION, F.struct(*PRODUCT_KEY).alias("product"), F.ceil(size / block).cast("int").alias("blocks"))
    one = products.select(*SESSION, F.col("product").alias("a"), F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int").alias("_block"))
    other = products.select(*SESSION, F.col("product").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_block"))
    pairs = one.join(other, [*SESSION, "_block"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("session_count"))
    both = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("r")), F.struct(F.col("b").alias("p"), F.col("a").alias("r")))
    related = pairs.select(F.inline(both), "session_count").select(
        F.col("p.product_id"), F.col("p.product_category"), F.col("r.product_id").alias("related_id"),
        F.col("r.product_category").alias("related_category"), "session_count",
    )
    order = [F.desc("session_count"), F.asc("related_id"), F.asc("related_category")]
    best = related.withColumn("rank", F.row_number().over(Window.partitionBy(*PRODUCT_KEY).orderBy(*order))).where(F.col("rank") <= k)
    sessions = views.groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("sessions"))
    return best.join(sessions, PRODUCT_KEY).select(
        *PRODUCT_KEY, "rank", "related_id", "related_category", "session_count", (F.col("session_count") / F.col("sessions")).alias("session_share")
    )


def product_view_to_cart(activity: DataFrame) -> DataFrame:
    """Per product the clients that viewed it, and those that asked for the cart then or later in the same session.

    ``activity`` is that of products and ``in_cart``, whether a request was for the cart or checkout.
    """
    carts = activity.where("in_cart").groupBy(*SESSION).agg(F.max("last_ts").alias("cart_ts"))
    views = activity.where("product_id IS NOT NULL").join(carts, SESSION, "left")
    clients = views.groupBy(*PRODUCT_KEY, "client_ip").agg(F.bool_or(F.coalesce(F.col("cart_ts") >= F.col("first_ts"), F.lit(False))).alias("went_on"))
    counted = clients.groupBy(*PRODUCT_KEY).agg(F.count(F.lit(1)).alias("viewer_count"), F.count_if("went_on").alias("cart_client_count"))
    return counted.withColumn("cart_share", F.col("cart_client_count") / F.col("viewer_count"))
