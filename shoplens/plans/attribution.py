"""Revenue that campaigns brought in, by the campaign a shopper clicked last before ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import kept_for_sales
from shoplens.operators.asof import asof_latest
from shoplens.sources.tables import ShopTables, shop_tables


def campaign_attribution(spark: SparkSession, source: str | ShopTables, days: int = 7) -> DataFrame:
    """Orders, shoppers and revenue credited to each campaign, set against its budget.

    A kept order is credited to the campaign of the shopper's latest click, if that is at most
    ``days`` old; so every order is credited once at most.
    """
    t = shop_tables(spark, source)
    clicks = t.campaign_touches.where("interaction_type = 'clicked'").withColumn("order_date", F.col("interaction_date"))
    orders = t.shop_orders.where(kept_for_sales(F.col("order_status"))).select("order_id", "customer_id", "order_date", "total_amount")
    latest = asof_latest(orders, "order_id", clicks, "customer_id", "order_date", "interaction_id", ["campaign_id"])
    credited = orders.join(latest, "order_id").where(F.col("latest.order_date") >= F.col("order_date") - F.expr(f"INTERVAL '{int(days)}' DAY"))
    # Two steps, so that a campaign with most orders is summed by shopper first.
    per_shopper = credited.groupBy(F.col("latest.campaign_id").alias("campaign_id"), "customer_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    sums = per_shopper.groupBy("campaign_id").agg(F.sum("n").alias("n"), F.count("*").alias("shoppers"), F.sum("amount").alias("revenue"))
    campaigns = t.campaign_touches.groupBy("campaign_id", "campaign_name").agg(F.max("budget").alias("budget"))
    campaigns = campaigns.groupBy("campaign_id").agg(F.min("campaign_name").alias("campaign_name"), F.max("budget").alias("budget"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    return campaigns.join(sums, "campaign_id", "left").select(
        "campaign_id", "campaign_name", "budget", F.coalesce("n", F.lit(0)).alias("attributed_orders"), F.coalesce("shoppers", F.lit(0)).alias("attributed_shoppers"),
        revenue.alias("attributed_revenue"), F.when(F.col("budget") != 0, revenue.cast("double") / F.col("budget").cast("double")).alias("return_on_budget"),
    )


CAMPAIGN_ATTRIBUTION_SQL = """
WITH credited AS (
  SELECT o.*, c.campaign_id FROM shop_orders o JOIN campaign_touches c ON c.customer_id = o.customer_id
    AND c.interaction_type = 'clicked' AND c.interaction_date BETWEEN o.order_date - INTERVAL 7 DAY AND o.order_date
  WHERE order_status NOT IN ('cancelled', 'returned')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.interaction_date DESC, c.interaction_id DESC) = 1
), campaigns AS (
  SELECT campaign_id, min(campaign_name) AS campaign_name, max(budget) AS budget FROM campaign_touches GROUP BY campaign_id
)
SELECT k.campaign_id, any_value(k.campaign_name) AS campaign_name, any_value(k.budget)::DECIMAL(10,2) AS budget, count(order_id) AS attributed_orders,
  count(DISTINCT customer_id) AS attributed_shoppers, coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS attributed_revenue,
  coalesce(sum(total_amount), 0)::DOUBLE / nullif(any_value(k.budget), 0)::DOUBLE AS return_on_budget
FROM campaigns k LEFT JOIN credited c ON c.campaign_id = k.campaign_id GROUP BY k.campaign_id
"""
