"""Shop state over many past dates from one pass: problem detectors per day, and moves between segments.

Sliding windows are kept as changes. A row that counts in the windows of some span of days adds
1 on the first of them and takes it away after the last; the changes of all rows are summed
by day, and a running total over the days (one row each) gives every window.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import as_datetime, date_lit, kept_for_sales, pct, ts_lit
from shoplens.operators.fold import fold_by_key
from shoplens.operators.ntile import grouped_ntile
from shoplens.plans.marts import RFM_NO_ORDER_RECENCY, rfm_segment_label
from shoplens.plans.reviews import complaint_themes_frame
from shoplens.sources.tables import ShopTables, shop_tables

# ---------------------------------------------------------------- detectors per day


def _span(first: Column, last: Column, **counts: Column) -> Column:
    """Two changes (day, counts): up on the first day, down after the last."""
    up = F.struct(first.alias("day"), *[v.cast("long").alias(k) for k, v in counts.items()])
    down = F.struct(F.date_add(last, 1).alias("day"), *[(-v.cast("long")).alias(k) for k, v in counts.items()])
    return F.array(up, down)


def _conversion_changes(t: ShopTables, start: datetime, end: datetime) -> DataFrame:
    """Changes of the visits that viewed and purchased in the last 7 days (cv, cp) and in the 21 days before (bv, bp).

    A visit counts once in a window, however many of its days lie there: each of its days
    stands for it only until the next one takes over.
    """
    span = (F.col("event_timestamp") >= ts_lit(start - timedelta(days=28))) & (F.col("event_timestamp") < ts_lit(end))
    events = t.clickstream.where(F.col("session_id").isNotNull() & F.col("event_type").isin("product_view", "purchase") & span)
    days = events.select("session_id", "event_type", F.to_date("event_timestamp").alias("at")).distinct()
    following = F.lead("at").over(Window.partitionBy("session_id", "event_type").orderBy("at"))
    days = days.withColumn("next", following)
    view, buy = F.col("event_type") == "product_view", F.col("event_type") == "purchase"
    recent = _span(F.date_add("at", 1), F.least(F.date_add("at", 7), "next"), v=view, p=buy)
    earlier = _span(F.date_add("at", 8), F.least(F.date_add("at", 28), F.date_add("next", 7)), v=view, p=buy)
    parts = [days.select(F.inline(spans)).groupBy("day").agg(F.sum("v").alias(f"{side}v"), F.sum("p").alias(f"{side}p")) for side, spans in (("c", recent), ("b", earlier))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _cart_changes(t: ShopTables) -> DataFrame:
    """Changes of all and of abandoned carts in the last 7 days (cn, ca) and in the 21 days before (bn, ba)."""
    days = t.carts.where("created_at is not null").groupBy(F.to_date("created_at").alias("at")).agg(F.count("*").alias("n"), F.count_if(F.col("cart_status") == "abandoned").alias("a"))
    recent = days.select(F.inline(_span(F.date_add("at", 1), F.date_add("at", 7), cn=F.col("n"), ca=F.col("a"))))
    return recent.unionByName(days.select(F.inline(_span(F.date_add("at", 8), F.date_add("at", 28), bn=F.col("n"), ba=F.col("a")))), allowMissingColumns=True)


def _complaint_changes(t: ShopTables) -> DataFrame:
    """Changes of negative reviews, and of those about delivery and support, in the last 60 days."""
    themes = complaint_themes_frame(t.reviews, datetime(1970, 3, 2))
    days = themes.groupBy(F.to_date("review_date").alias("at")).agg(F.count("*").alias("n"), F.count_if("is_delivery").alias("d"), F.count_if("is_support").alias("s"))
    return days.select(F.inline(_span(F.date_add("at", 1), F.date_add("at", 60), negative=F.col("n"), delivery=F.col("d"), support=F.col("s"))))


def _rating_changes(t: ShopTables, min_reviews: int, threshold: float) -> DataFrame:
    """Changes of the number of products whose ratings of the last 30 days fell clearly below the earlier ones."""
    days = t.reviews.join(t.products.select("product_id"), "product_id", "left_semi").groupBy("product_id", F.to_date("review_date").alias("at")).agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    n, s, none = F.col("n"), F.col("s").cast("long"), F.lit(0).cast("long")
    row = lambda after, *values: F.struct(F.date_add("at", after).alias("day"), *[v.alias(k) for k, v in zip(("rn", "rs", "hn", "hs"), values, strict=True)])
    moves = days.select("product_id", F.inline(F.array(row(1, n, s, none, none), row(31, -n, -s, n, s)))).groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in ("rn", "rs", "hn", "hs")])
    own = Window.partitionBy("product_id").orderBy("day")
    state = moves.select("day", F.lead("day").over(own).alias("until"), *[F.sum(c).over(own).alias(c) for c in ("rn", "rs", "hn", "hs")])
    c = F.col
    fell = (c("hs") * c("rn") - c("rs") * c("hn")).cast("decimal(30,4)") > F.lit(Decimal(str(threshold))).cast("decimal(10,4)") * c("hn") * c("rn")
    falling = state.where((c("rn") >= min_reviews) & (c("hn") >= min_reviews) & fell)
    return falling.select(F.inline(_span(c("day"), F.date_sub("until", 1), declining=F.lit(1)))).where("day is not null")


def problem_history(
    spark: SparkSession, source: str | ShopTables, from_day="2024-05-01", to_day="2024-07-01", min_views: int = 30, drop_threshold: float = 20.0,
    baseline_divisor: float = 3.0, min_carts: int = 10, spike_threshold: float = 15.0, min_reviews: int = 3, rating_threshold: float = 0.5,
    min_negative: int = 5, min_hits: int = 6,
) -> DataFrame:
    """What the time-based detectors measured at the start of each day, and the problems that they would have reported."""
    t = shop_tables(spark, source)
    start, end = as_datetime(from_day), as_datetime(to_day)
    calendar = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"))
    parts = [calendar, _conversion_changes(t, start, end), _cart_changes(t), _complaint_changes(t), _rating_changes(t, min_reviews, rating_threshold)]
    measures = ("cv", "cp", "bv", "bp", "cn", "ca", "bn", "ba", "negative", "delivery", "support", "declining")
    changes = fold_by_key("day", parts, [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    totals = changes.select("day", *[F.sum(m).over(Window.orderBy("day")).alias(m) for m in measures]).where(F.col("day").between(date_lit(start), date_lit(end)))
    c = F.col
    rates = totals.withColumns({
        "conversion_rate": pct(c("cp"), c("cv")), "conversion_baseline": pct(c("bp"), c("bv")) / float(baseline_divisor),
        "abandonment_rate": pct(c("ca"), c("cn")), "abandonment_baseline": pct(c("ba"), c("bn")),
    })
    change = lambda more, less, base: F.when(c(base) > 0, (c(more) - c(less)) / c(base) * 100.0)
    rates = rates.withColumns({
        "conversion_drop_pct": change("conversion_baseline", "conversion_rate", "conversion_baseline"),
        "abandonment_spike_pct": change("abandonment_rate", "abandonment_baseline", "abandonment_baseline"),
    })
    many = c("negative") >= min_negative
    fired = {
        "cart_abandonment_spike": (c("cn") >= min_carts) & (c("abandonment_spike_pct") > spike_threshold),
        "conversion_drop": (c("cv") >= min_views) & (c("conversion_drop_pct") > drop_threshold),
        "logistics_complaint_spike": many & (c("delivery") >= min_hits),
        "review_deterioration": c("declining") >= 1,
        "support_friction_spike": many & (c("support") >= min_hits),
    }
    return rates.select(
        "day", "conversion_rate", "conversion_baseline", "conversion_drop_pct", "abandonment_rate", "abandonment_baseline", "abandonment_spike_pct",
        c("delivery").alias("delivery_complaints"), c("support").alias("support_complaints"), c("declining").alias("declining_products"),
        F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in fired.items()])).alias("problem_types"),
    )


# ---------------------------------------------------------------- segments over time

MIGRATION_DATES = (date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1), date(2024, 7, 1))


def segment_migration(spark: SparkSession, source: str | ShopTables, dates=MIGRATION_DATES) -> DataFrame:
    """Shoppers by their RFM segments at neighbouring dates, each as if only what was known then existed.

    The quintiles of all measures at all dates come from one sort.
    """
    t = shop_tables(spark, source)
    at = [as_datetime(d) for d in dates]
    c = F.col
    earlier = [c("order_date") < ts_lit(d) for d in at]
    orders = t.shop_orders.where(kept_for_sales(c("order_status"))).groupBy("customer_id").agg(*[
        column for k, before in enumerate(earlier) for column in (F.max(F.when(before, c("order_date"))).alias(f"last{k}"), F.count_if(before).alias(f"n{k}"), F.sum(F.when(before, c("total_amount"))).alias(f"sum{k}"))
    ])
    shoppers = t.shoppers.select("customer_id", "registration_date").join(orders, "customer_id", "left")
    number = lambda value, default: F.coalesce(value, F.lit(default)).cast("double").alias("value")
    measured = F.array(*[
        F.struct(F.lit(k).alias("at"), F.lit(measure).alias("measure"), value)
        for k, d in enumerate(at)
        for measure, value in (("r", number(-F.datediff(date_lit(d), F.to_date(f"last{k}")), -RFM_NO_ORDER_RECENCY)), ("f", number(c(f"n{k}"), 0)), ("m", number(c(f"sum{k}"), 0)))
    ])
    dates_of = F.array(*[date_lit(d) for d in at])
    long = shoppers.select("customer_id", "registration_date", F.inline(measured)).where(F.col("registration_date") < F.element_at(dates_of, c("at") + 1)).drop("registration_date")
    scored = grouped_ntile(long, ["at", "measure"], [c("value"), c("customer_id")], 5, "score")
    score = lambda k, m: F.max(F.when((c("at") == k) & (c("measure") == m), c("score")))
    wide = scored.groupBy("customer_id").agg(*[score(k, m).alias(f"{m}{k}") for k in range(len(at)) for m in "rfm"])
    segment = [F.when(c(f"r{k}").isNotNull(), rfm_segment_label(c(f"r{k}"), c(f"f{k}"), c(f"m{k}"))) for k in range(len(at))]
    moves = F.array(*[
        F.struct(date_lit(at[k]).alias("from_date"), date_lit(at[k + 1]).alias("to_date"), F.coalesce(segment[k], F.lit("Unregistered")).alias("old_segment"), segment[k + 1].alias("new_segment"))
        for k in range(len(at) - 1)
    ])
    pairs = wide.select(F.inline(moves)).where("new_segment is not null")
    return pairs.groupBy("from_date", "to_date", "old_segment", "new_segment").agg(F.count("*").alias("shoppers"))


PROBLEM_HISTORY_SQL = """
WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2024-05-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)) AS d), v AS (
  SELECT d, count(DISTINCT session_id) FILTER (event_type = 'product_view' AND event_timestamp >= d - INTERVAL 7 DAY) AS cv,
    count(DISTINCT session_id) FILTER (event_type = 'purchase' AND event_timestamp >= d - INTERVAL 7 DAY) AS cp,
    count(DISTINCT session_id) FILTER (event_type = 'product_view' AND event_timestamp < d - INTERVAL 7 DAY) AS bv,
    count(DISTINCT session_id) FILTER (event_type = 'purchase' AND event_timestamp < d - INTERVAL 7 DAY) AS bp
  FROM days LEFT JOIN clickstream ON event_timestamp < d AND event_timestamp >= d - INTERVAL 28 DAY GROUP BY d
), k AS (
  SELECT d, count(cart_id) FILTER (created_at >= d - INTERVAL 7 DAY) AS cn, count(cart_id) FILTER (created_at < d - INTERVAL 7 DAY) AS bn,
    count(cart_id) FILTER (created_at >= d - INTERVAL 7 DAY AND cart_status = 'abandoned') AS ca,
    count(cart_id) FILTER (created_at < d - INTERVAL 7 DAY AND cart_status = 'abandoned') AS ba
  FROM days LEFT JOIN carts ON created_at < d AND created_at >= d - INTERVAL 28 DAY GROUP BY d
), w AS (
  SELECT d, count(review_id) AS negative,
    count(*) FILTER (regexp_matches(lower(review_text), 'delivery|driver|courier|late|package|lost|door')) AS delivery,
    count(*) FILTER (regexp_matches(lower(review_text), 'customer service|refund|return|support|rude|agent|refused')) AS support
  FROM days LEFT JOIN reviews ON review_date < d AND review_date >= d - INTERVAL 60 DAY AND rating <= 2 AND review_text IS NOT NULL GROUP BY d
), p AS (
  SELECT d, product_id FROM days JOIN reviews ON review_date < d JOIN products USING (product_id) GROUP BY d, product_id
  HAVING count_if(review_date >= d - INTERVAL 30 DAY) >= 3 AND count_if(review_date < d - INTERVAL 30 DAY) >= 3
    AND avg(rating) FILTER (review_date < d - INTERVAL 30 DAY) - avg(rating) FILTER (review_date >= d - INTERVAL 30 DAY) > 0.5
), x AS (
  SELECT *, coalesce(cp * 100 / nullif(cv, 0)::DOUBLE, 0) AS r1, coalesce(bp * 100 / nullif(bv, 0)::DOUBLE, 0) / 3 AS b1,
    coalesce(ca * 100 / nullif(cn, 0)::DOUBLE, 0) AS r2, coalesce(ba * 100 / nullif(bn, 0)::DOUBLE, 0) AS b2,
    (SELECT count(*) FROM p WHERE p.d = v.d) AS declining
  FROM v JOIN k USING (d) JOIN w USING (d)
), y AS (SELECT *, (b1 - r1) / nullif(b1, 0) * 100 AS drop_pct, (r2 - b2) / nullif(b2, 0) * 100 AS spike_pct FROM x)
SELECT d::DATE AS day, r1 AS conversion_rate, b1 AS conversion_baseline, drop_pct AS conversion_drop_pct, r2 AS abandonment_rate, b2 AS abandonment_baseline,
  spike_pct AS abandonment_spike_pct, delivery::BIGINT AS delivery_complaints, support::BIGINT AS support_complaints, declining AS declining_products,
  list_filter([CASE WHEN cn >= 10 AND spike_pct > 15 THEN 'cart_abandonment_spike' END, CASE WHEN cv >= 30 AND drop_pct > 20 THEN 'conversion_drop' END,
    CASE WHEN negative >= 5 AND delivery >= 6 THEN 'logistics_complaint_spike' END, CASE WHEN declining > 0 THEN 'review_deterioration' END,
    CASE WHEN negative >= 5 AND support >= 6 THEN 'support_friction_spike' END], lambda z: z IS NOT NULL) AS problem_types
FROM y
"""

SEGMENT_MIGRATION_SQL = """
WITH dates AS (SELECT unnest([DATE '2024-04-01', DATE '2024-05-01', DATE '2024-06-01', DATE '2024-07-01']) AS d), b AS (
  SELECT d, s.customer_id, coalesce(d - max(order_date)::DATE, 9999) AS days, count(order_id) AS orders, coalesce(sum(total_amount), 0) AS spent
  FROM dates JOIN shoppers s ON registration_date < d
    LEFT JOIN shop_orders o ON o.customer_id = s.customer_id AND order_date < d AND order_status NOT IN ('cancelled', 'returned')
  GROUP BY d, s.customer_id
), q AS (
  SELECT d, customer_id, ntile(5) OVER (PARTITION BY d ORDER BY days DESC, customer_id) AS r, ntile(5) OVER (PARTITION BY d ORDER BY orders, customer_id) AS f,
    ntile(5) OVER (PARTITION BY d ORDER BY spent, customer_id) AS m FROM b
), g AS (
  SELECT d, customer_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'VIP' WHEN r >= 4 AND f >= 3 THEN 'Loyal' WHEN r >= 3 AND m >= 3 THEN 'Potential'
    WHEN r >= 4 AND f = 1 THEN 'New' WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN r <= 2 THEN 'Churned' ELSE 'Regular' END AS segment FROM q
)
SELECT (n.d - INTERVAL 1 MONTH)::DATE AS from_date, n.d AS to_date, coalesce(o.segment, 'Unregistered') AS old_segment, n.segment AS new_segment, count(*) AS shoppers
FROM g n LEFT JOIN g o ON o.customer_id = n.customer_id AND o.d = n.d - INTERVAL 1 MONTH WHERE n.d > DATE '2024-04-01' GROUP BY ALL
"""
