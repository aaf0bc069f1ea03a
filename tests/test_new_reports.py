"""Loading, churn scores and small cases of the journeys, recommendations and audiences."""

from datetime import datetime

import pytest

from shoplens.operators.ntile import grouped_median
from shoplens.plans.churn import churn_scores, shopper_pasts
from shoplens.plans.details import campaign_audience
from shoplens.plans.journeys import event_steps
from shoplens.plans.loading import _repeated, load_shop_tables, loaded_tables
from shoplens.plans.quality import quality_report_frame
from shoplens.sources.tables import SCHEMAS, ShopTables, shop_tables
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_load_keeps_the_schema(spark, request, folder, scratch_dir):
    tables_dir = request.getfixturevalue(folder)
    first = {row.table_name: row for row in load_shop_tables(spark, tables_dir, scratch_dir + "/one").collect()}
    loaded = loaded_tables(spark, scratch_dir + "/one")
    for name, row in first.items():
        assert row.rows_loaded + row.rows_rejected == row.rows_read == shop_tables(spark, tables_dir)[name].count()
        assert row.rows_loaded == loaded[name].count()
    assert quality_report_frame(loaded).where("violations > 0").collect() == []
    again = load_shop_tables(spark, loaded, scratch_dir + "/two")
    assert again.where("rows_rejected > 0 or references_cleared > 0").collect() == []


def test_bad_rows_reject_those_that_refer_to_them(spark, empty, scratch_dir):
    at = datetime(2024, 1, 1)
    rows = {
        "shoppers": [(1, "a"), (2, "b"), (3, "a"), (4, None)],
        "visits": [(10, 1), (11, 3), (12, 2)],
        "carts": [(20, 1, 10), (21, 2, 11), (22, 3, 12)],
    }
    names = {"shoppers": ["customer_id", "customer_code"], "visits": ["session_id", "customer_id"], "carts": ["cart_id", "customer_id", "session_id"]}
    frames = {}
    for name, values in rows.items():
        known = {"registration_date": at.date(), "session_start": at}
        full = [tuple(dict(zip(names[name], value)).get(c, known.get(c)) for c in SCHEMAS[name].fieldNames()) for value in values]
        frames[name] = spark.createDataFrame(full, SCHEMAS[name])
    counts = load_shop_tables(spark, ShopTables(spark, empty, frames), scratch_dir)
    found = {row.table_name: tuple(row)[1:] for row in counts.where("rows_read > 0").collect()}
    assert found == {"shoppers": (4, 2, 2, 0), "visits": (3, 2, 1, 0), "carts": (3, 2, 1, 1)}
    assert {(c.cart_id, c.session_id) for c in loaded_tables(spark, scratch_dir)["carts"].collect()} == {(20, 10), (21, None)}


def test_a_row_is_left_out_only_for_one_that_stays(spark):
    rows = spark.createDataFrame([(0, 1, "x"), (1, 2, "x"), (2, 2, "y"), (3, 3, "y"), (4, 3, "z"), (5, 9, "q")], "_row long, id long, code string")
    assert {row[0] for row in _repeated(rows, ["id", "code"], F.col("id")).collect()} == {1, 3}


def test_steps_cross_hours(spark):
    times = [datetime(2024, 1, 1, 0, 59), datetime(2024, 1, 1, 0, 59), datetime(2024, 1, 1, 3, 0), datetime(2024, 1, 1, 3, 1)]
    events = spark.createDataFrame([(7, n, at, kind) for n, (at, kind) in enumerate(zip(times, "abca"))], "session_id long, event_id long, event_timestamp timestamp_ntz, event_type string")
    steps = {(row.from_type, row.to_type, None if row.seconds is None else float(row.seconds)) for row in event_steps(events).collect()}
    assert steps == {("start", "a", None), ("a", "b", 0.0), ("b", "c", 7260.0), ("c", "a", 60.0), ("a", "exit", None)}


def test_grouped_median(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 9), ("a", 2), ("b", 1), ("b", 4), ("c", 5)], "kind string, n long")
    assert {tuple(row) for row in grouped_median(rows.repartition(3), ["kind"], "n", "median").collect()} == {("a", 2.0), ("b", 2.5), ("c", 5.0)}


def test_audience_is_empty_once_reached(spark, sf001):
    t = shop_tables(spark, sf001)
    left = campaign_audience(spark, t).select("campaign_id", "customer_id")
    campaigns = t.campaign_touches.drop("customer_id", "interaction_type").dropDuplicates(["campaign_id"])
    reached = campaigns.join(left, "campaign_id").withColumn("interaction_type", F.lit("sent"))
    assert campaign_audience(spark, t.replace(campaign_touches=t.campaign_touches.unionByName(reached))).isEmpty()


def test_churn_scores_rank_shoppers_and_ignore_the_future(spark, sf001, empty, scratch_dir):
    at = datetime(2024, 5, 2)
    t = shop_tables(spark, sf001)
    scores = churn_scores(spark, t, at, output_dir=scratch_dir)
    outcome = shopper_pasts(t, [at], 60).select("customer_id", "label")
    rows = scores.join(outcome, "customer_id").toPandas()
    ranks, gone = rows["churn_probability"].rank(), rows["label"] == 1
    pairs = gone.sum() * (~gone).sum()
    assert (ranks[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / pairs > 0.5
    assert rows["churn_probability"].between(0, 1).all()
    known = t.replace(shop_orders=t.shop_orders.where(F.col("order_date") < F.lit(at)), visits=t.visits.where(F.col("session_start") < F.lit(at)))
    assert sorted(churn_scores(spark, known, at, output_dir=scratch_dir).collect()) == sorted(scores.collect())
    assert churn_scores(spark, empty, output_dir=scratch_dir).isEmpty()
