"""Daily sales per product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tallybook.operators.joins import join_lookup


def daily_sku_sales(
    line_items: DataFrame, orders: DataFrame, products: DataFrame, start_date: date
) -> DataFrame:
    """Compute each product's daily order count and item quantity, from ``start_date`` onwards.

    Line items are pre-aggregated per order and product, which avoids a distinct count of orders
    and reduces skew from large orders and bestsellers before the join. Names are joined last.
    """
    recent_orders = orders.filter(f"o_orderdate >= TIMESTAMP_NTZ '{start_date}'")
    order_dates = recent_orders.selectExpr(
        "o_orderkey AS l_orderkey", "date(o_orderdate) AS day"
    )
    line_items = line_items.withColumnRenamed("l_partkey", "sku_id")
    per_order = line_items.groupBy("l_orderkey", "sku_id").agg(
        F.sum("l_quantity").alias("items")
    )
    per_day = (
        join_lookup(
            per_order,
            order_dates,
            ["l_orderkey"],
            spread="sku_id",
            measure_on=line_items,
        )
        .groupBy("sku_id", "day")
        .agg(
            count("*").alias("order_count"),
            zeroifnull(F.sum("items")).alias("item_quantity"),
        )
    )
    sku_names = products.selectExpr("p_partkey AS sku_id", "p_name AS sku_name")
    enriched = per_day.join(sku_names, "sku_id", "left")
    return enriched.select("sku_id", "day", "sku_name", "order_count", "item_quantity")
