"""Job behaviour that reference SQL cannot state: detectors at lowered thresholds,
settlement, segment round trips, splits, metrics, quantiles, samples and text rules."""

import math
import os
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.plans import evaluation, kpis, refresh, review_feed, reviews, settlement
from shoplens.sources.commit import publish, read_committed
from shoplens.sources.tables import shop_tables


# ---------------------------------------------------------------- detectors


# ---------------------------------------------------------------- settlement and segments


def test_checkout_tables_are_consistent(spark, sf001):
    t = shop_tables(spark, sf001)
    tabs = settlement.checkout_tables(t)
    lines = tabs["checkout_lines"].toPandas()
    orders = tabs["orders"].toPandas()
    assert len(orders) == lines.cart_id.nunique()
    totals = lines.groupby("cart_id").subtotal.sum()
    for o in orders.itertuples():
        assert o.total_amount == totals[o.cart_id]
    assert tabs["order_lines"].count() == len(lines) == tabs["events"].count()
    assert tabs["order_lines"].select("order_item_id").distinct().count() == len(lines)
    stock = tabs["stock"].toPandas()
    for s in stock.itertuples():
        expect = s.stock_before - s.settled_quantity if s.stock_before >= s.settled_quantity else s.stock_before
        assert s.stock_quantity == expect


def test_settlements_build_on_each_other(spark, sf001, scratch_dir):
    t = shop_tables(spark, sf001)
    ledger = os.path.join(scratch_dir, "ledger")
    settled = settlement.settle_checkout(spark, t, ledger=ledger)
    returned = settlement.settle_returns(spark, t, ledger=ledger)
    assert settled.count() > 0 and returned.count() > 0
    # A run that was interrupted before its commit changes nothing.
    t.shop_orders.limit(5).write.parquet(os.path.join(ledger, "run=interrupted", "orders"))
    assert settlement.settle_checkout(spark, t, ledger=ledger).count() == 0
    assert settlement.settle_checkout(spark, t, t.carts.where("cart_status = 'active'"), ledger=ledger).count() == 0
    assert settlement.settle_returns(spark, t, ledger=ledger).count() == 0

    now = settlement.settled_tables(t, ledger)
    carts = settled.select("cart_id").distinct()
    assert now.shop_orders.count() == t.shop_orders.count() + carts.count()
    assert now.shop_orders.select("order_id").distinct().count() == t.shop_orders.select("order_id").distinct().count() + carts.count()
    assert {r.cart_status for r in now.carts.join(carts, "cart_id").collect()} == {"converted"}
    assert {r.order_status for r in now.shop_orders.join(returned.select("order_id"), "order_id").collect()} == {"returned"}
    payments = now["payments"]
    assert payments.count() == payments.select("payment_id").distinct().count() == carts.count() + returned.count()

    before = {r.product_id: r.stock_quantity for r in t.products.collect()}
    for r in settled.groupBy("product_id").sum("quantity").collect():
        if before[r.product_id] >= r[1]:
            before[r.product_id] -= r[1]
    for r in returned.collect():
        before[r.product_id] += 1
    assert {r.product_id: r.stock_quantity for r in now.products.collect()} == before


def test_uncommitted_runs_are_invisible(spark, scratch_dir):
    root = os.path.join(scratch_dir, "pub")
    run = publish(spark, root, {"a": spark.range(3), "b": lambda w: w["a"].where("id > 0")})
    assert read_committed(spark, root, "b", run).count() == 2
    spark.range(5).write.parquet(os.path.join(root, "run=orphan", "a"))
    with pytest.raises(FileNotFoundError):
        read_committed(spark, root, "a", "orphan")
    assert read_committed(spark, root, "a").count() == 3


# ---------------------------------------------------------------- splits, metrics, quantiles


def test_binary_metrics_against_brute_force(spark):
    # Made-up scores with ties across classes.
    rows = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.2), (0, 0.7), (1, 0.1), (0, 0.1), (1, 0.55), (0, 0.5)]
    df = spark.createDataFrame(rows, "label int, score double")
    m = evaluation.binary_metrics_frame(df).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    tp = sum(1 for y, s in rows if y == 1 and s >= 0.5)
    fp = sum(1 for y, s in rows if y == 0 and s >= 0.5)
    assert (m.tp, m.fp) == (tp, fp)
    assert m.roc_auc == round(auc, 4)


def test_multiclass_metrics_against_brute_force(spark):
    rows = [("A", "A"), ("A", "B"), ("B", "B"), ("C", "A"), ("C", "C"), ("C", "C"), ("B", "A")]
    df = spark.createDataFrame(rows, "label string, prediction string")
    got = {r["class"]: r for r in evaluation.multiclass_metrics_frame(df, ["A", "B", "C"]).collect()}
    for k in "ABC":
        tp = sum(1 for y, p in rows if y == k and p == k)
        pp = sum(1 for _, p in rows if p == k)
        tt = sum(1 for y, _ in rows if y == k)
        assert got[k].precision == round(tp / pp if pp else 0, 4)
        assert got[k].recall == round(tp / tt if tt else 0, 4)
        assert got[k].support == tt
    assert got["weighted"].support == len(rows)
    assert got["A"].accuracy == round(4 / 7, 4)


def test_word_count_quantiles_within_rank_tolerance(spark, sf001):
    got = reviews.review_word_count_quantiles(spark, sf001).collect()
    words = sorted(
        len((t or "").split())
        for (t,) in duckdb.sql(f"SELECT review_text FROM '{sf001}/reviews.parquet'").fetchall()
    )
    n = len(words)
    assert [r.p for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in got:
        lo = sum(1 for w in words if w < r.word_count)
        hi = sum(1 for w in words if w <= r.word_count)
        assert lo <= r.p * n + 0.01 * n and hi >= r.p * n - 0.01 * n, (r.p, r.word_count)


# ---------------------------------------------------------------- review export and text rules


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = review_feed.sample_reviews(spark, sf001, n=40).toPandas()
    b = review_feed.sample_reviews(spark, sf001, n=40).toPandas()
    assert len(a) == 40
    assert a.sort_values(list(a.columns)).reset_index(drop=True).equals(b.sort_values(list(b.columns)).reset_index(drop=True))
    total = review_feed.cleaned_reviews(spark, sf001).count()
    assert review_feed.sample_reviews(spark, sf001, n=10**6).count() == total


def test_review_export_cleaning_edge_rows(spark):
    # Made-up export rows: unparseable ratings, empty texts, odd dates and defaults.
    rows = [
        ("Ana", None, "Rated 4 out of 5 stars", "Nice", "Works well", "2024-05-03T10:11:12.000Z"),
        (None, "in", "rated 0", None, "bad", "2024-05-03"),
        ("Bo", "DE", "n/a", "Great", "ok", "2024-05-03 10:11:12"),
        ("Cy", "FR", "4 stars", None, None, "not a date"),
        ("Di", "US", "Rated 9 out of 5 stars", "  ", "\n  x  \t", None),
    ]
    raw = spark.createDataFrame(rows, "reviewer_name string, country string, rating string, review_title string, "
                                      "review_text string, review_date string")
    got = review_feed.clean_review_feed(raw).collect()
    assert [(r.reviewer_name, r.country, r.stars) for r in got] == [("Ana", "US", 4), ("Anonymous Customer", "in", 0),
                                                                     ("Di", "US", 9)]
    assert got[0].full_text == "Nice. Works well" and got[0].review_ts == datetime(2024, 5, 3, 10, 11, 12)
    assert got[1].full_text == ". bad" and got[1].review_ts == datetime(2024, 5, 3)
    assert got[2].full_text == ". \n  x" and got[2].sentiment_label == "Positive" and got[2].sentiment_score == 3.0


def test_text_rules_on_made_up_reviews(spark, scratch_dir):
    # Made-up shop reviews exercising substring matching and ties.
    rows = [
        (1, 5, "The plate was fine"),
        (2, 1, "Terrible and bad but great"),
        (3, 3, None),
        (4, 4, "GOOD price, fast delivery, never late"),
    ]
    r = spark.createDataFrame(rows, "review_id long, rating int, review_text string")
    for c, t in [("customer_id", "long"), ("product_id", "long"), ("order_id", "long"), ("review_date", "timestamp_ntz"),
                 ("is_verified", "boolean"), ("sentiment_score", "decimal(3,2)")]:
        r = r.withColumn(c, F.lit(None).cast(t))
    r.write.parquet(os.path.join(scratch_dir, "reviews.parquet"))
    topics = {x.review_id: x.topics for x in reviews.review_topics(spark, scratch_dir).collect()}
    assert topics[1] == ["Delivery & Logistics"]
    assert topics[3] == ["General"]
    assert topics[4] == ["Delivery & Logistics", "Pricing & Billing"]
    ks = {x.review_id: x for x in reviews.keyword_sentiment(spark, scratch_dir).collect()}
    assert ks[2].sentiment == "Negative" and ks[2].matched_negative == ["terrible", "bad"]
    assert ks[3].sentiment == "Neutral" and ks[3].prob_negative == 0.8
    assert ks[4].matched_positive == ["fast", "good"] and ks[4].matched_negative == ["never"]


def test_review_export_csv_reader(spark, scratch_dir):
    from shoplens.sources.review_export import read_review_export

    # Made-up export: a quoted text with a line break and an embedded quote, and a short line.
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as fh:
        fh.write(" Reviewer Name ,Profile Link,Country,Review Count,Review Date,Rating,Review Title,Review Text,"
                 "Date of Experience\n")
        fh.write('Ana,/u/1,US,3 reviews,2024-05-03T10:11:12.000Z,Rated 5 out of 5 stars,Great,'
                 '"Fast ""and"" neat\nwould buy again",2024-05-01\n')
        fh.write("Bo,/u/2,DE,1 review,2024-05-04,Rated 2 out of 5 stars,Meh,Late,2024-05-02\n")
    df = read_review_export(spark, path)
    assert df.columns[0] == "reviewer_name"
    rows = df.collect()
    assert [r.reviewer_name for r in rows] == ["Ana", "Bo"]
    assert rows[0].review_text == 'Fast "and" neat\nwould buy again'
    cleaned = review_feed.clean_review_feed(df).collect()
    assert [r.stars for r in cleaned] == [5, 2]


def test_dashboard_refresh_appends_snapshots(spark, sf0001, scratch_dir):
    path = refresh.refresh_dashboard(spark, sf0001, period_seconds=0, refreshes=2, output_dir=scratch_dir)
    snaps = spark.read.parquet(path)
    assert snaps.select("refreshed_at").distinct().count() == 2
    widgets = {r.widget for r in snaps.select("widget").distinct().collect()}
    assert {"kpis", "kpi_deltas", "revenue_trend", "funnel", "funnel_rates", "activity_feed", "problems"} <= widgets


@pytest.mark.parametrize("star,sentiment,term", [(None, "Positive", "GREAT"), (1, None, None), (None, "Neutral", "%"),
                                                  (None, "Negative", "delivery")])
def test_recent_reviews_filters(spark, sf001, star, sentiment, term):
    from compare import assert_same_rows

    where = ["TRUE"]
    if star is not None:
        where.append(f"r.rating = {star}")
    where.append({"Positive": "r.rating >= 4", "Neutral": "r.rating = 3", "Negative": "r.rating <= 2", None: "TRUE"}[sentiment])
    if term:
        t = term.lower().replace("'", "''")
        where.append(f"(contains(lower(r.review_text), '{t}') OR contains(lower(p.product_name), '{t}'))")
    sql = f"""
    SELECT r.review_id, r.rating, r.review_text, r.sentiment_score::DOUBLE AS sentiment_score, r.review_date,
           r.is_verified, r.product_id, p.product_name, p.category AS category_name, r.customer_id, c.customer_code,
           c.city
    FROM reviews r JOIN products p ON r.product_id = p.product_id JOIN shoppers c ON r.customer_id = c.customer_id
    WHERE {' AND '.join(where)}
    ORDER BY r.review_date DESC, r.review_id DESC LIMIT 50
    """
    df = reviews.recent_reviews(spark, sf001, star=star, sentiment=sentiment, term=term)
    assert_same_rows(df, sf001, sql, ordered=True)


def test_device_funnel_range_edges(spark, sf001):
    from shoplens.plans import funnel

    assert funnel.funnel_by_device_range(spark, sf001, start="2024-06-30 00:00:00", end="2024-06-01 00:00:00").count() == 0
    one_day = funnel.funnel_by_device_range(spark, sf001, start="2024-06-10 00:00:00", end="2024-06-10 23:59:59")
    whole = funnel.funnel_by_device_range(spark, sf001)
    assert one_day.agg(F.sum("views")).first()[0] <= whole.agg(F.sum("views")).first()[0]
    rows = one_day.collect()
    assert [r.conversion_pct for r in rows] == sorted((r.conversion_pct for r in rows), reverse=True)


def test_quality_report_is_a_dated_table(spark, sf0001, scratch_dir):
    from shoplens.plans import quality

    a = quality.data_quality_report(spark, sf0001, report_date="2024-07-01", output_dir=scratch_dir)
    b = quality.data_quality_report(spark, sf0001, report_date="2024-07-01", output_dir=scratch_dir)
    assert a.count() == b.count() > 0
    table = spark.read.parquet(scratch_dir)
    assert [r.report_date for r in table.select("report_date").distinct().collect()] == [date(2024, 7, 1)]
    assert table.select("run_id").distinct().count() == 2


def test_return_tables_are_consistent(spark, odd):
    t = shop_tables(spark, odd)
    tabs = settlement.return_tables(t)
    returns = tabs["returns"].toPandas()
    assert returns.return_id.is_unique
    assert set(tabs["order_status"].toPandas().order_id) == set(returns.order_id)
    restock = tabs["stock"].toPandas()
    assert restock.returned_quantity.sum() == len(returns)
    assert (restock.stock_quantity == restock.stock_before + restock.returned_quantity).all()
    pays = tabs["payments"].toPandas()
    assert len(pays) == len(returns) and (pays.payment_status == "refunded").all()
    events = tabs["events"].toPandas()
    assert events.event_id.is_unique and len(events) == len(returns)
    assert (events.event_type == "return_request").all()
