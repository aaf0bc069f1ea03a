"""How likely shoppers are to stay away, learned from how earlier ones behaved."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import as_datetime, days_before, kept_for_sales, ts_lit
from shoplens.operators.ntile import frozen
from shoplens.plans.models import models_root
from shoplens.session import run_dir
from shoplens.sources.tables import ShopTables, shop_tables

PAST_PERIODS = 3
FEATURES = ("log_recency", "log_orders", "log_spend", "log_recent_orders", "log_pace", "overdue", "log_recent_visits")


def shopper_pasts(t: ShopTables, moments: list[datetime], days: int) -> DataFrame:
    """What was known of each shopper with an order at each moment, and whether one followed within `days`.

    Orders and visits are summed per shopper and moment in one pass.
    """
    at = F.explode(F.array(*[ts_lit(m) for m in moments]))
    span = F.expr(f"INTERVAL '{int(days)}' DAY")
    orders = t.shop_orders.where(kept_for_sales(F.col("order_status"))).select("customer_id", F.col("order_date").alias("time"), "total_amount", F.lit(True).alias("is_order"))
    visits = t.visits.select("customer_id", F.col("session_start").alias("time"), F.lit(None).cast("decimal(12,2)").alias("total_amount"), F.lit(False).alias("is_order"))
    both = orders.unionByName(visits).where(F.col("customer_id").isNotNull() & (F.col("time") < ts_lit(max(moments)) + span)).withColumn("moment", at)
    past, order, recent = F.col("time") < F.col("moment"), F.col("is_order"), F.col("time") >= F.col("moment") - span
    sums = both.groupBy("moment", "customer_id").agg(
        F.min(F.when(past & order, F.col("time"))).alias("first_at"), F.max(F.when(past & order, F.col("time"))).alias("last_at"),
        F.count_if(past & order).alias("past_orders"), F.sum(F.when(past & order, F.col("total_amount"))).cast("decimal(18,2)").alias("past_spend"),
        F.count_if(past & recent & order).alias("recent_orders"), F.count_if(past & recent & ~order).alias("recent_visits"),
        F.max(order & ~past & (F.col("time") < F.col("moment") + span)).alias("came_back"),
    ).where("past_orders > 0")
    since = lambda a, b: F.datediff(F.col(b), F.col(a)).cast("double")
    sums = sums.withColumns({"recency": since("last_at", "moment"), "pace": (since("first_at", "moment") + 1) / F.col("past_orders")})
    return sums.select(
        "moment", "customer_id", F.col("recency").cast("int").alias("days_since_last_order"), "past_orders", "past_spend", (~F.col("came_back")).cast("double").alias("label"),
        F.log1p("recency").alias("log_recency"), F.log1p("past_orders").alias("log_orders"), F.log1p(F.greatest(F.coalesce("past_spend", F.lit(0)), F.lit(0)).cast("double")).alias("log_spend"),
        F.log1p("recent_orders").alias("log_recent_orders"), F.log1p("pace").alias("log_pace"), F.least(F.col("recency") / F.col("pace"), F.lit(10.0)).alias("overdue"),
        F.log1p("recent_visits").alias("log_recent_visits"),
    )


def churn_scores(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 60, output_dir: str | None = None) -> DataFrame:
    """Probability that each shopper places no order within the next `days`.

    The model is fitted on the periods of `days` that ended by `as_of` and saved with its
    feature list. Without any past outcome to learn from, everyone gets 0.5.
    """
    t, now = shop_tables(spark, source), as_datetime(as_of)
    known = t.replace(shop_orders=t.shop_orders.where(F.col("order_date") < ts_lit(now)), visits=t.visits.where(F.col("session_start") < ts_lit(now)))
    moments = [days_before(now, days * k) for k in range(PAST_PERIODS + 1)]
    pasts = frozen(shopper_pasts(known, moments, days))
    today, outcomes = pasts.where(F.col("moment") == ts_lit(now)), pasts.where(F.col("moment") < ts_lit(now))
    columns = ("customer_id", "days_since_last_order", "past_orders", "past_spend")
    if outcomes.isEmpty():
        return today.select(*columns, F.lit(0.5).alias("churn_probability"))
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"), StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001),
    ]
    model = Pipeline(stages=steps).fit(outcomes)
    path = run_dir(spark, "churn", models_root(spark, output_dir))
    model.write().save(f"{path}/logistic_regression")
    spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string").write.parquet(f"{path}/feature_list")
    return model.transform(today).select(*columns, vector_to_array("probability")[1].alias("churn_probability"))
