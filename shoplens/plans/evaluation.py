"""Classifier evaluation as Spark aggregates: confusion counts, precision/recall/F1 and an
exact ROC-AUC.

ROC-AUC is the probability that a random positive scores above a random negative (ties
count one half). It is computed exactly from one row per distinct score: for each score,
positives × (negatives with a lower score + ½ negatives with the same score); the
"negatives with a lower score" come from a distributed running sum, not from a single-task
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even
from shoplens.functions.text import SENTIMENT_LABELS, sentiment_label
from shoplens.operators.ntile import global_sum_before
from shoplens.plans.features import purchase_features_frame, purchase_probability
from shoplens.plans.reviews import keyword_sentiment_frame
from shoplens.sources.tables import ShopTables, shop_tables


def _safe_div(n, d):
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def binary_metrics_frame(
    scored: DataFrame, label_col: str = "label", score_col: str = "score", threshold: float = 0.5, digits: int = 4
) -> DataFrame:
    """n, tp, fp, tn, fn, accuracy, precision, recall, f1 and roc_auc (0 when a class is missing) of a scored frame.

    The scored rows are read once, into one row per distinct score; all figures follow from those.
    """
    y = F.col(label_col)
    per_score = scored.groupBy(F.col(score_col).alias("_s")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(y == 1).cast("long").alias("pos"),
        F.count_if(y == 0).cast("long").alias("neg"),
    )
    ranked = global_sum_before(per_score, [F.col("_s").asc()], ["neg"])
    hit = F.col("_s") >= threshold

    def total(rows: str, where: Column | None = None) -> Column:
        value = F.col(rows) if where is None else F.when(where, F.col(rows))
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    c = ranked.agg(
        total("rows").alias("n"),
        total("pos", hit).alias("tp"),
        total("neg", hit).alias("fp"),
        total("neg", ~hit).alias("tn"),
        total("pos", ~hit).alias("fn"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_wins"),
        (total("pos").cast("double") * total("neg")).alias("_pairs"),
    )
    col = F.col
    m = c.select(
        "*",
        _safe_div(col("tp") + col("tn"), col("n")).alias("accuracy"),
        _safe_div(col("tp"), col("tp") + col("fp")).alias("precision"),
        _safe_div(col("tp"), col("tp") + col("fn")).alias("recall"),
        _safe_div(col("_wins"), col("_pairs")).alias("roc_auc"),
    )
    m = m.withColumn("f1", _safe_div(2 * col("precision") * col("recall"), col("precision") + col("recall")))
    return m.select(
        "n", "tp", "fp", "tn", "fn",
        *[round_half_even(col(k), digits).alias(k) for k in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    )


def binary_metrics(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Evaluation of the rule-based purchase score against the purchased label of closed visits."""
    f = purchase_features_frame(shop_tables(spark, source))
    scored = f.select(F.col("purchased").alias("label"), purchase_probability(f).alias("score"))
    return binary_metrics_frame(scored)


def multiclass_metrics_frame(
    df: DataFrame, classes: Sequence[str], label_col: str = "label", pred_col: str = "prediction", digits: int = 4
) -> DataFrame:
    """Per-class precision, recall, F1 and support, a support-weighted row, and accuracy."""
    y, p = F.col(label_col), F.col(pred_col)
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(y == p).alias("_ok")]
    for i, k in enumerate(classes):
        aggs += [
            F.count_if(y == k).alias(f"_t{i}"), F.count_if(p == k).alias(f"_p{i}"),
            F.count_if((y == k) & (p == k)).alias(f"_c{i}"),
        ]
    c = df.agg(*aggs)
    rows = []
    col = F.col
    for i, k in enumerate(classes):
        prec = _safe_div(col(f"_c{i}"), col(f"_p{i}"))
        rec = _safe_div(col(f"_c{i}"), col(f"_t{i}"))
        f1 = _safe_div(2 * prec * rec, prec + rec)
        rows.append(F.struct(F.lit(k).alias("class"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
                             col(f"_t{i}").cast("long").alias("support")))
    per_class = c.select(F.inline(F.array(*rows)), _safe_div(col("_ok"), col("_all")).alias("accuracy"))
    weighted = per_class.agg(
        F.lit("weighted").alias("class"),
        _safe_div(F.sum(col("precision") * col("support")), F.sum("support")).alias("precision"),
        _safe_div(F.sum(col("recall") * col("support")), F.sum("support")).alias("recall"),
        _safe_div(F.sum(col("f1") * col("support")), F.sum("support")).alias("f1"),
        F.sum("support").cast("long").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )
    out = per_class.unionByName(weighted)
    return out.select(
        "class", *[round_half_even(col(k), digits).alias(k) for k in ("precision", "recall", "f1")], "support",
        round_half_even(col("accuracy"), digits).alias("accuracy"),
    )


def multiclass_metrics(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Evaluation of the keyword sentiment rule against star-derived labels of shop reviews."""
    r = shop_tables(spark, source).reviews.where(F.col("review_text").isNotNull())
    rows = keyword_sentiment_frame(r, "rating").select(
        sentiment_label(F.col("rating")).alias("label"), F.col("sentiment").alias("prediction")
    )
    return multiclass_metrics_frame(rows, SENTIMENT_LABELS)


def _binary_sql() -> str:
    from shoplens.plans.features import PURCHASE_FEATURES_SQL, PURCHASE_PROBABILITY_SQL

    return """
WITH s AS (
  SELECT purchased AS label, """ + PURCHASE_PROBABILITY_SQL + """ AS score FROM (""" + PURCHASE_FEATURES_SQL + """)
), c AS (
  SELECT count(*)::BIGINT AS n,
    count(*) FILTER (WHERE score >= 0.5 AND label = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE score >= 0.5 AND label = 0)::BIGINT AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 0)::BIGINT AS tn,
    count(*) FILTER (WHERE score < 0.5 AND label = 1)::BIGINT AS fn
  FROM s
), g AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score
), r AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g
), a AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) ELSE 0 END
    AS auc FROM r
), m AS (
  SELECT *, CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n ELSE 0 END AS acc,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS prec,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS rec
  FROM c
)
SELECT n, tp, fp, tn, fn, round_even(acc, 4)::DOUBLE AS accuracy, round_even(prec, 4)::DOUBLE AS precision,
  round_even(rec, 4)::DOUBLE AS recall,
  round_even(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END, 4)::DOUBLE AS f1,
  round_even(auc, 4)::DOUBLE AS roc_auc
FROM m, a
"""


def _multiclass_sql() -> str:
    from shoplens.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS

    pos = " + ".join(f"contains(t, '{w}')::INTEGER" for w in POSITIVE_WORDS)
    neg = " + ".join(f"contains(t, '{w}')::INTEGER" for w in NEGATIVE_WORDS)
    return f"""
WITH r AS (
  SELECT CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS y,
         {pos} AS np, {neg} AS nn
  FROM (SELECT rating, lower(review_text) AS t FROM reviews WHERE review_text IS NOT NULL)
), p AS (
  SELECT y, CASE WHEN np > nn THEN 'Positive' WHEN nn > np THEN 'Negative' ELSE 'Neutral' END AS p FROM r
), k AS (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS cls), m AS (
  SELECT cls,
    (SELECT count(*) FROM p WHERE y = cls AND p.p = cls) AS c,
    (SELECT count(*) FROM p WHERE p.p = cls) AS np_, (SELECT count(*) FROM p WHERE y = cls) AS nt
  FROM k
), s AS (
  SELECT cls, CASE WHEN np_ > 0 THEN c::DOUBLE / np_ ELSE 0 END AS pr, CASE WHEN nt > 0 THEN c::DOUBLE / nt ELSE 0 END AS re,
    nt FROM m
), f AS (SELECT *, CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END AS f1 FROM s),
acc AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y = p)::DOUBLE / count(*) ELSE 0 END AS a FROM p)
SELECT cls AS class, round_even(pr, 4)::DOUBLE AS precision, round_even(re, 4)::DOUBLE AS recall,
  round_even(f1, 4)::DOUBLE AS f1, nt::BIGINT AS support, round_even(a, 4)::DOUBLE AS accuracy FROM f, acc
UNION ALL
SELECT 'weighted', round_even(CASE WHEN sum(nt) > 0 THEN sum(pr * nt) / sum(nt) ELSE 0 END, 4)::DOUBLE,
  round_even(CASE WHEN sum(nt) > 0 THEN sum(re * nt) / sum(nt) ELSE 0 END, 4)::DOUBLE,
  round_even(CASE WHEN sum(nt) > 0 THEN sum(f1 * nt) / sum(nt) ELSE 0 END, 4)::DOUBLE, sum(nt)::BIGINT,
  round_even(max(a), 4)::DOUBLE
FROM f, acc
"""


BINARY_METRICS_SQL = _binary_sql()
MULTICLASS_METRICS_SQL = _multiclass_sql()
