"""Money figures of the shop, beside its page views and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_gmv(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Gross merchandise value, orders and buyers per day and sales region of the customer.

    Every order counts, whatever its status; a day or region that is not known is null.  Orders are added up by day and
    customer before they meet the customers, so a busy customer is one row a day and each row is one buyer.
    """
    price = F.nanvl(F.coalesce("o_totalprice", F.lit(0.0)), F.lit(0.0))
    spent = orders.groupBy(F.to_date("o_orderdate").alias("day"), "o_custkey").agg(
        F.count("*").alias("orders"), F.sum(price).alias("gmv"))
    regions = nation.join(region, nation["n_regionkey"] == region["r_regionkey"]).select("n_nationkey", F.col("r_name").alias("region"))
    placed = customer.join(regions, customer["c_nationkey"] == regions["n_nationkey"]).select("c_custkey", "region")
    return spent.join(placed, spent["o_custkey"] == placed["c_custkey"], "left").groupBy("day", "region").agg(
        F.sum("orders").alias("orders"), F.count("o_custkey").alias("buyers"), F.sum("gmv").alias("gmv"))


# DuckDB reference SQL over views named orders, customer, nation and region.
DAILY_GMV_SQL = """
SELECT CAST(o_orderdate AS DATE) AS day, r_name AS region, count(*) AS orders, count(DISTINCT o_custkey) AS buyers,
       sum(CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0 ELSE o_totalprice END) AS gmv
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey GROUP BY 1, 2
"""
