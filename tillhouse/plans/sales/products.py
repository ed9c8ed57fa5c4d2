"""Product rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import not_null
from tillhouse.functions.measures import round_amount
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.lines import get_distinct_lines
from tillhouse.sources.tables import order_feed
from tillhouse.storage.scratch import materialize


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year."""
    columns = ("country", "order_date", "product_id", "order_id", "sales")
    return top_selling_products(
        get_distinct_lines(order_feed(spark, data_dir), columns)
    )


def top_selling_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and year, breaking ties by ascending product id.

    Each task keeps only its local top N before the ranking shuffle.
    """
    valid_lines = lines.filter(not_null("country", "order_date", "product_id"))
    products = valid_lines.groupBy(
        "country", F.year("order_date").alias("order_year"), "product_id"
    ).agg(
        round_amount(F.sum("sales")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = products.select(
        "country",
        "order_year",
        F.row_number().over(rank_window).alias("product_rank"),
        "product_id",
        "revenue",
        "orders",
    )
    return ranked.filter(F.col("product_rank") <= top_n)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs found in at least three orders, with their lift (observed / expected co-occurrence)."""
    return frequent_product_pairs(order_feed(spark, data_dir))


def frequent_product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with exact counts regardless of order size."""
    order_items = lines.select("order_id", "product_id").toDF("basket", "item")
    basket_items = materialize(
        order_items.filter(not_null("basket", "item")).distinct()
    )
    total_orders = float(basket_items.select("basket").distinct().count())
    lift = (
        F.col("shared")
        * total_orders
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return find_frequent_pairs(basket_items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        lift.alias("lift"),
    )
