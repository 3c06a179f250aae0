"""Products that a client hasn't viewed yet but similar clients have."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.numbering import number_in_order
from loglens.operators.products import PRODUCT_KEY
from loglens.sources.sinks import write_snapshot
from loglens.sources.workspace import run_dir


def _numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The distinct ``keys`` with numbers from 1, as the factorisation needs them."""
    hashed = rows.select(*keys).distinct().withColumn("_hash", F.pmod(F.xxhash64(*keys), F.lit(4096)))
    order = [F.asc(c) for c in ("_hash", *keys)]
    return number_in_order(hashed, order, name, [F.col("_hash")]).select(*keys, F.col(name).cast("int").alias(name))


def recommend_products(views: DataFrame, k: int = 10, factors: int = 16, iterations: int = 10, seed: int = 7) -> DataFrame:
    """The ``k`` products not viewed yet that suit each client best, from ``views (client_ip, product_id, product_category, views)``.

    Views are factorised as implicit feedback, more of them meaning more certainty.  As what a client has viewed
    is left out afterwards, more than ``k`` products must be ranked for it: clients are taken in groups by how many
    they have viewed, each group with as many products more, so that even a crawler gets all it can.  Clients that
    have viewed every product get none.
    """
    spark = views.sparkSession
    path = run_dir(spark, "recommendations")
    clients, products = _numbered(views, ["client_ip"], "client"), _numbered(views, PRODUCT_KEY, "product")
    write_snapshot(views.join(clients, "client_ip").join(products, PRODUCT_KEY), path)
    known = spark.read.parquet(path)
    if known.isEmpty():
        return known.select("client_ip", F.lit(0).alias("rank"), *PRODUCT_KEY, F.lit(0.0).alias("score"))

    als = ALS(rank=factors, maxIter=iterations, implicitPrefs=True, alpha=10.0, userCol="client", itemCol="product", ratingCol="views", seed=seed)
    model = als.fit(known.select("client", "product", F.col("views").cast("float").alias("views")))
    viewed = known.groupBy("client").agg(F.count(F.lit(1)).alias("n"))
    most, groups, low, high = viewed.agg(F.max("n")).first()[0], [], 0, 16
    while low < most:
        group = viewed.where((F.col("n") > low) & (F.col("n") <= high))
        groups.append(model.recommendForUserSubset(group, k + min(high, most)))
        low, high = high, high * 8
    ranked = reduce(DataFrame.unionByName, groups).select("client", F.inline("recommendations")).withColumnRenamed("rating", "score")
    new = ranked.join(known.select("client", "product"), ["client", "product"], "left_anti")
    best = new.withColumn("rank", F.row_number().over(Window.partitionBy("client").orderBy(F.desc("score"), F.asc("product")))).where(F.col("rank") <= k)
    names = known.select("product", *PRODUCT_KEY).distinct()
    return best.join(names, "product").join(known.select("client", "client_ip").distinct(), "client").select(
        "client_ip", "rank", *PRODUCT_KEY, F.col("score").cast("double").alias("score")
    )
