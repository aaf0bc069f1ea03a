"""Learned models: values in range, better than the majority class, exact relations
between scored columns, and an exact save/load round trip."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F
from test_plans import plan

from shoplens.plans import models
from shoplens.plans.review_feed import cleaned_reviews
from shoplens.sources.tables import shop_tables


@pytest.fixture(scope="module")
def purchase_run(spark, sf001, tmp_path_factory):
    t = shop_tables(spark, sf001)
    return models.train_tabular(spark, models.purchase_matrix(t), "session_id", models.PURCHASE_FEATURES, "purchase",
                                str(tmp_path_factory.mktemp("models")))


def test_training_rows_fill_whole_waves_of_tasks():
    assert models.fit_partitions(10, 8) == 1
    assert models.fit_partitions(100_000, 8) == 5
    for rows in (200_000, 2_000_000, 12_000_000):
        parts = models.fit_partitions(rows, 8)
        assert parts % 8 == 0 and rows / parts <= models.MOST_TASK_ROWS


def test_scoring_takes_the_rows_made_for_training(spark, sf001, purchase_run, monkeypatch):
    monkeypatch.setattr(models, "train_tabular", lambda *_: purchase_run)
    assert "FileScan" not in plan(models.score_purchase_model(spark, sf001))


def test_review_export_is_cleaned_once(spark, sf001):
    vocabulary, _ = models._sentiment_data(spark, shop_tables(spark, sf001))
    assert "FileScan" not in plan(vocabulary)


def test_sentiment_rows_are_dealt_once_over_the_cores(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "LEAST_TASK_ROWS", 100)
    train = models.train_sentiment(spark, shop_tables(spark, sf001), str(tmp_path)).train
    assert "FileScan" not in plan(train)
    sizes = [row[0] for row in train.groupBy(F.spark_partition_id()).agg(F.count("*")).select("count(1)").collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 1.5 * min(sizes)


def test_sentiment_model_and_scores(spark, sf001, tmp_path):
    summary = models.train_sentiment_model(spark, sf001, output_dir=str(tmp_path)).first()
    targets = cleaned_reviews(spark, shop_tables(spark, sf001)).groupBy("sentiment_target").count().toPandas()["count"]
    largest_class = targets.max() / targets.sum()
    bayes = models.sentiment_naive_bayes(spark, sf001).first()
    for found in (summary, bayes):
        assert 0 <= found.weighted_f1 <= 1 and found.accuracy > largest_class + 0.1
    terms = models.sentiment_top_terms(spark, sf001).toPandas()
    assert sorted(terms["class"].unique()) == ["Negative", "Neutral", "Positive"]
    for _, g in terms.groupby("class"):
        assert list(g.sort_values("rank").coefficient) == sorted(g.coefficient, reverse=True)
    s = models.score_reviews(spark, sf001).toPandas()
    probs = s[["p_negative", "p_neutral", "p_positive"]]
    assert ((probs.sum(axis=1) - 1).abs() <= 0.0015).all()
    assert (s.confidence == probs.max(axis=1)).all()
    def dec(x):
        return Decimal(repr(x))

    for r in s.itertuples():
        diff = (dec(r.p_positive) - dec(r.p_negative)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert Decimal(repr(r.score)) == diff
        implied = Decimal("1.5") * dec(r.p_negative) + 3 * dec(r.p_neutral) + Decimal("4.8") * dec(r.p_positive)
        assert r.stars == min(5, max(1, int(implied.quantize(Decimal("1"), rounding=ROUND_HALF_EVEN))))
    assert s.trigger_terms.map(len).max() <= 6


def test_model_store_round_trip(spark, sf001, tmp_path):
    store = models.model_store(spark, sf001, output_dir=str(tmp_path))
    assert "clickstream" not in plan(store)
    rows = store.collect()
    assert {r.model for r in rows} == {"logistic_regression", "random_forest"}
    assert all(r.max_abs_diff == 0.0 and r.feature_count == len(models.PURCHASE_FEATURES) for r in rows)


def test_stored_sentiment_run_scores_the_same(spark, sf001, tmp_path):
    run = models.train_sentiment(spark, shop_tables(spark, sf001), output_dir=str(tmp_path))
    fresh = models.score_reviews(spark, sf001, model_path=run.path).toPandas().sort_values("review_id")
    again = models.score_reviews(spark, sf001, model_path=run.path).toPandas().sort_values("review_id")
    assert len(fresh) > 0
    assert fresh[["review_id", "p_negative", "p_neutral", "p_positive", "sentiment"]].reset_index(drop=True).equals(
        again[["review_id", "p_negative", "p_neutral", "p_positive", "sentiment"]].reset_index(drop=True))
