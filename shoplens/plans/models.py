"""MLlib models: purchase and abandonment prediction, review sentiment, and batch scoring.

* Tabular models: ``VectorAssembler`` → ``StandardScaler`` → class-balanced
  ``LogisticRegression`` as the baseline, and a class-balanced ``RandomForestClassifier``
  (100 trees, depth ≤ 10, seed 42). Class balance is a per-row ``weight`` equal to
  n / (classes · n_class), the same weighting as "balanced" class weights.
* Sentiment: TF-IDF vectors (vocabulary and idf fitted on the training part only) and a
  class-balanced multinomial ``LogisticRegression`` with inverse regularisation strength
  C = 1, i.e. ``regParam = 1 / Σ weights`` without feature standardisation; multinomial
  ``NaiveBayes`` (smoothing 1) as a baseline.
* Splits are decided by a seeded hash of each row's id (or content), so they are stable
  across runs and clusters and need no per-class window.

Fitted artefacts are written under a models folder, one run folder per training run:
pipeline models via MLlib persistence, plus the feature list, vocabulary, metrics and
importances as Parquet tables, so a later job can load and score without retraining.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplens.functions.columns import round_half_even
from shoplens.functions.text import SENTIMENT_LABELS
from shoplens.operators.ntile import frozen
from shoplens.plans.evaluation import binary_metrics_frame, multiclass_metrics_frame
from shoplens.plans.features import (
    CART_NUMERIC,
    CHANNEL_LEVELS,
    DEVICE_LEVELS,
    PURCHASE_NUMERIC,
    cart_features_frame,
    intent_columns,
    is_test,
    model_matrix_frame,
    numeric_matrix,
    risk_columns,
)
from shoplens.plans.review_feed import cleaned_reviews
from shoplens.plans.text_features import VOCABULARY_SIZE, apply_vocabulary, doc_terms, fit_vocabulary
from shoplens.session import run_dir, shared_dir
from shoplens.sources.tables import ShopTables, shop_tables

MIN_TRAINING_ROWS = 50
# A task of an iterative fit has no fewer rows than this (its own tree statistics would cost more), and no more than that.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 250_000
TREES, DEPTH, SEED = 100, 10, 42
ONE_HOT = tuple(f"device_{lv}" for lv in DEVICE_LEVELS) + tuple(f"channel_{lv}" for lv in CHANNEL_LEVELS)
PURCHASE_FEATURES = PURCHASE_NUMERIC + ONE_HOT
CART_FEATURES = CART_NUMERIC + ONE_HOT


def models_root(spark: SparkSession, base: str | None = None) -> str:
    return base or f"{shared_dir(spark)}/shoplens/models"


def _run_dir(spark: SparkSession, name: str, base: str | None) -> str:
    return f"{models_root(spark, base)}/{name}/run={uuid.uuid4().hex[:12]}"


def balanced_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``weight`` = n / (k · n_class): every class carries the same total weight."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_nc"))
    tot = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(tot).select(label_col, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label_col)


def fit_partitions(rows: int, cores: int) -> int:
    """Partitions for an iterative fit over so many rows: full waves over all cores, or fewer tasks when rows are few."""
    waves = -(-rows // (cores * MOST_TASK_ROWS))
    return max(1, min(cores * waves, rows // LEAST_TASK_ROWS))


def training_rows(train: DataFrame, id_col: str) -> DataFrame:
    """Weighted rows for iterative fits, dealt evenly over the cores once: each pass of a fit lasts as long as its largest task."""
    parts = fit_partitions(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    weighted = balanced_weights(train)
    return frozen(weighted.repartition(parts, id_col) if parts > 1 else weighted)


def _positive_probability(pred: DataFrame) -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


# ---------------------------------------------------------------- tabular models


@dataclass
class TabularRun:
    path: str
    metrics: DataFrame
    forest: PipelineModel
    baseline: PipelineModel
    features: tuple[str, ...]
    matrix: DataFrame


def train_tabular(
    spark: SparkSession, matrix: DataFrame, id_col: str, features: tuple[str, ...], name: str,
    output_dir: str | None = None,
) -> TabularRun:
    """Train the baseline and the forest on the hash split, evaluate, save; returns the run."""
    # Iterative fitting passes over the data many times: materialise the matrix once
    # (reliable checkpoint in the shared folder) instead of recomputing its plan per pass.
    data = frozen(matrix.withColumn("is_test", is_test(F.col(id_col))))
    n = data.count()
    if n < MIN_TRAINING_ROWS:
        raise ValueError(f"not enough rows to train {name}: {n} < {MIN_TRAINING_ROWS}")
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    n_train = train.count()
    train = training_rows(train, id_col)
    assemble = VectorAssembler(inputCols=list(features), outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=200,
                            regParam=1.0 / max(n_train, 1))
    rf = RandomForestClassifier(featuresCol="raw_features", labelCol="label", weightCol="weight", numTrees=TREES,
                                maxDepth=DEPTH, seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True)
    baseline = Pipeline(stages=[assemble, scale, lr]).fit(train)
    forest = Pipeline(stages=[assemble, rf]).fit(train)
    rows = None
    for model_name, model in (("logistic_regression", baseline), ("random_forest", forest)):
        pred = model.transform(test)
        scored = pred.select(F.col("label"), _positive_probability(pred).alias("score"))
        m = binary_metrics_frame(scored).select(
            F.lit(model_name).alias("model"), "accuracy", "precision", "recall", "f1", "roc_auc"
        )
        rows = m if rows is None else rows.unionByName(m)
    path = _run_dir(spark, name, output_dir)
    baseline.write().save(f"{path}/logistic_regression")
    forest.write().save(f"{path}/random_forest")
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string").write.parquet(
        f"{path}/feature_list"
    )
    importances = forest.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(features, importances), key=lambda p: (-p[1], p[0]))[:15]
    spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                          "rank int, feature string, importance double").write.parquet(f"{path}/feature_importance")
    rows.write.parquet(f"{path}/metrics")
    return TabularRun(path, spark.read.parquet(f"{path}/metrics"), forest, baseline, features, data)


def purchase_matrix(t: ShopTables) -> DataFrame:
    return model_matrix_frame(t)


def cart_matrix(t: ShopTables) -> DataFrame:
    return numeric_matrix(cart_features_frame(t), "cart_id", "abandoned", CART_NUMERIC)


def train_purchase_model(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Purchase prediction: test-set metrics of the balanced baseline and the balanced forest."""
    t = shop_tables(spark, source)
    return train_tabular(spark, purchase_matrix(t), "session_id", PURCHASE_FEATURES, "purchase", output_dir).metrics


def train_abandonment_model(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Cart abandonment prediction: test-set metrics of the balanced baseline and forest."""
    t = shop_tables(spark, source)
    return train_tabular(spark, cart_matrix(t), "cart_id", CART_FEATURES, "abandonment", output_dir).metrics


def _forest_and_matrix(
    spark: SparkSession, matrix: DataFrame, id_col: str, features: tuple[str, ...], name: str, model_path: str | None, output_dir: str | None
) -> tuple[PipelineModel, DataFrame]:
    """The stored forest, or a new one, and the rows to score; rows made for training are not made again."""
    if model_path:
        return PipelineModel.load(f"{model_path}/random_forest"), matrix
    run = train_tabular(spark, matrix, id_col, features, name, output_dir)
    return run.forest, run.matrix


def score_purchase_model(
    spark: SparkSession, source: str | ShopTables, model_path: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Forest purchase probability for every closed visit, with intent level and action.

    ``model_path`` names a stored training run; without it a model is trained first.
    """
    t = shop_tables(spark, source)
    forest, matrix = _forest_and_matrix(spark, purchase_matrix(t), "session_id", PURCHASE_FEATURES, "purchase", model_path, output_dir)
    pred = forest.transform(matrix)
    p = round_half_even(_positive_probability(pred), 3)
    return pred.select("session_id", p.alias("purchase_probability")).select(
        "session_id", "purchase_probability", *intent_columns(F.col("purchase_probability"))
    )


def score_abandonment_model(
    spark: SparkSession, source: str | ShopTables, model_path: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Forest abandonment probability for every finished cart, with risk level and action."""
    t = shop_tables(spark, source)
    forest, matrix = _forest_and_matrix(spark, cart_matrix(t), "cart_id", CART_FEATURES, "abandonment", model_path, output_dir)
    pred = forest.transform(matrix)
    p = round_half_even(_positive_probability(pred), 3)
    return pred.select("cart_id", p.alias("abandonment_probability")).select(
        "cart_id", "abandonment_probability", *risk_columns(F.col("abandonment_probability"))
    )


def model_store(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Save the purchase models with their feature list, load them back and re-score.

    One row per stored model: its path, feature count, rows scored and the largest
    difference between the probabilities before saving and after loading (0 for an exact
    round trip).
    """
    t = shop_tables(spark, source)
    run = train_tabular(spark, purchase_matrix(t), "session_id", PURCHASE_FEATURES, "purchase", output_dir)
    stored = spark.read.parquet(f"{run.path}/feature_list").orderBy("position")
    out = None
    for name, model in (("logistic_regression", run.baseline), ("random_forest", run.forest)):
        loaded = PipelineModel.load(f"{run.path}/{name}")
        before = model.transform(run.matrix)
        before = before.select("session_id", _positive_probability(before).alias("a"))
        after = loaded.transform(run.matrix)
        after = after.select("session_id", _positive_probability(after).alias("b"))
        cmp = before.join(after, "session_id").agg(
            F.count(F.lit(1)).cast("long").alias("rows_scored"), F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff")
        )
        row = cmp.crossJoin(stored.agg(F.count(F.lit(1)).cast("int").alias("feature_count"))).select(
            F.lit(name).alias("model"), F.lit(f"{run.path}/{name}").alias("path"), "feature_count", "rows_scored",
            "max_abs_diff",
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- sentiment


def tfidf_vectors(docs: DataFrame, id_col: str, weights: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """One sparse feature vector per document from long-form (id, idx, weight) rows.

    MLlib stores a vector as a struct of type (0: sparse), size, indices and values. The
    struct is built with SQL functions, written to the shared folder and read back as a vector.
    """
    packed = weights.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("idx", "weight"))).alias("_e"))
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.coalesce("_e.idx", F.array().cast("array<int>")).cast("array<int>").alias("indices"),
        F.coalesce("_e.weight", F.array().cast("array<double>")).cast("array<double>").alias("values"),
    )
    path = run_dir(docs.sparkSession, "tfidf-vectors")
    docs.join(packed, id_col, "left").select(*docs.columns, vector.alias("features")).write.parquet(path)
    schema = StructType([*docs.schema.fields, StructField("features", VectorUDT())])
    return docs.sparkSession.read.schema(schema).parquet(path)


@dataclass
class SentimentRun:
    path: str
    vocabulary: DataFrame
    model: LogisticRegressionModel
    train: DataFrame
    test: DataFrame


def _sentiment_data(spark: SparkSession, t: ShopTables):
    c = cleaned_reviews(spark, t, with_position=True)
    # Document id from the stored row position: stable, and distinct for exact copies.
    keyed = c.select(
        F.xxhash64(F.col("_src_file"), F.col("_src_row")).alias("doc_id"), "full_text",
        F.col("sentiment_target").alias("label"),
    ).withColumn("is_test", is_test(F.xxhash64("full_text")))  # copies of a review share a side
    # The export is cleaned once, for the vocabulary and the vectors.
    docs = frozen(keyed.select("doc_id", "full_text", F.col("label").cast("double").alias("label"), "is_test"))
    train_docs = docs.where(~F.col("is_test"))
    vocab = frozen(fit_vocabulary(doc_terms(train_docs, "doc_id", "full_text"), train_docs.agg(F.count(F.lit(1)).alias("n"))))
    weights = apply_vocabulary(doc_terms(docs, "doc_id", "full_text"), vocab, "doc_id")
    vectors = tfidf_vectors(docs, "doc_id", weights)
    n = vectors.count()
    if n < MIN_TRAINING_ROWS:
        raise ValueError(f"not enough reviews to train the sentiment model: {n} < {MIN_TRAINING_ROWS}")
    return vocab, vectors


def train_sentiment(spark: SparkSession, t: ShopTables, output_dir: str | None = None) -> SentimentRun:
    vocab, vectors = _sentiment_data(spark, t)
    path = _run_dir(spark, "sentiment", output_dir)
    vocab.write.parquet(f"{path}/vocabulary")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    train = training_rows(vectors.where(~F.col("is_test")), "doc_id")
    test = vectors.where(F.col("is_test"))
    total_weight = train.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(family="multinomial", featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False, maxIter=200)
    model = lr.fit(train)
    model.write().save(f"{path}/model")
    return SentimentRun(path, vocab, model, train, test)


def _label_name(col: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), col.cast("int") + 1)


def _multiclass_row(pred: DataFrame, name: str) -> DataFrame:
    rows = pred.select(_label_name(F.col("label")).alias("label"), _label_name(F.col("prediction")).alias("prediction"))
    m = multiclass_metrics_frame(rows, SENTIMENT_LABELS)
    return m.where(F.col("class") == "weighted").select(
        F.lit(name).alias("model"), "accuracy", F.col("precision").alias("weighted_precision"),
        F.col("recall").alias("weighted_recall"), F.col("f1").alias("weighted_f1"),
    ), m


def train_sentiment_model(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Three-class review sentiment: test accuracy and weighted precision/recall/F1."""
    run = train_sentiment(spark, shop_tables(spark, source), output_dir)
    summary, per_class = _multiclass_row(run.model.transform(run.test), "tfidf_logistic")
    per_class.write.parquet(f"{run.path}/class_metrics")
    summary.write.parquet(f"{run.path}/metrics")
    return spark.read.parquet(f"{run.path}/metrics")


def sentiment_naive_bayes(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Multinomial naive Bayes baseline on the same TF-IDF features and split."""
    _, vectors = _sentiment_data(spark, shop_tables(spark, source))
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    model = nb.fit(vectors.where(~F.col("is_test")))
    summary, _ = _multiclass_row(model.transform(vectors.where(F.col("is_test"))), "naive_bayes")
    return summary


def coefficient_table(spark: SparkSession, run: SentimentRun) -> DataFrame:
    """(class, term, coefficient) of the fitted model: 3 × vocabulary rows, a model-sized table."""
    matrix = run.model.coefficientMatrix.toArray()
    rows = [(SENTIMENT_LABELS[c], i, float(matrix[c][i])) for c in range(matrix.shape[0]) for i in range(matrix.shape[1])]
    coef = spark.createDataFrame(rows, "class string, idx int, coefficient double")
    return coef.join(run.vocabulary.select("idx", "term"), "idx")


def sentiment_top_terms(spark: SparkSession, source: str | ShopTables, k: int = 12) -> DataFrame:
    """The k terms with the largest coefficient for each sentiment class."""
    run = train_sentiment(spark, shop_tables(spark, source))
    coef = coefficient_table(spark, run)
    w = Window.partitionBy("class").orderBy(F.col("coefficient").desc(), F.col("term").asc())
    return (
        coef.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("class", "rank", "term", "coefficient")
    )


def load_sentiment(spark: SparkSession, path: str) -> SentimentRun:
    """A stored sentiment run (vocabulary with idf weights and the fitted model)."""
    return SentimentRun(path, spark.read.parquet(f"{path}/vocabulary"), LogisticRegressionModel.load(f"{path}/model"),
                        None, None)


def score_reviews(
    spark: SparkSession, source: str | ShopTables, trigger_min: float = 0.4, triggers: int = 6,
    model_path: str | None = None,
) -> DataFrame:
    """Sentiment model scores for every shop review with text, with trigger terms.

    ``model_path`` names a stored sentiment run; without it the model is trained first.
    """
    t = shop_tables(spark, source)
    run = load_sentiment(spark, model_path) if model_path else train_sentiment(spark, t)
    docs = t.reviews.where(F.col("review_text").isNotNull()).select(F.col("review_id"), F.col("review_text"))
    terms = doc_terms(docs, "review_id", "review_text")
    weights = apply_vocabulary(terms, run.vocabulary, "review_id")
    vectors = tfidf_vectors(docs, "review_id", weights)
    pred = run.model.transform(vectors).select("review_id", vector_to_array(F.col("probability")).alias("p"))
    pn, pu, pp = (round_half_even(F.col("p").getItem(i), 3) for i in range(3))
    best = F.when((F.col("p")[2] >= F.col("p")[1]) & (F.col("p")[2] >= F.col("p")[0]), 2).when(
        F.col("p")[1] >= F.col("p")[0], 1
    ).otherwise(0)
    scored = pred.select("review_id", pn.alias("p_negative"), pu.alias("p_neutral"), pp.alias("p_positive"),
                         best.alias("_cls"))
    # Trigger terms: vocabulary terms of the review whose coefficient for the predicted
    # class exceeds the threshold, largest first (joined against the model-sized table).
    coef = coefficient_table(spark, run).where(F.col("coefficient") > trigger_min)
    present = weights.select("review_id", "idx").join(scored.select("review_id", _label_name(F.col("_cls")).alias("class")),
                                                      "review_id")
    hits = present.join(F.broadcast(coef), ["idx", "class"]).groupBy("review_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("coefficient")).alias("k"), F.col("term").alias("t")))).alias("_h")
    )
    out = scored.join(hits, "review_id", "left")
    probs = [F.col("p_negative"), F.col("p_neutral"), F.col("p_positive")]
    conf = F.element_at(F.array(*probs), F.col("_cls") + 1)
    # Score and stars from the published (rounded) probabilities in exact decimal
    # arithmetic, so the relations hold on the output columns themselves.
    d = [p.cast("decimal(6,3)") for p in probs]
    implied = F.lit(1.5).cast("decimal(3,1)") * d[0] + F.lit(3).cast("decimal(3,1)") * d[1] + F.lit(4.8).cast(
        "decimal(3,1)") * d[2]
    stars = F.least(F.lit(5), F.greatest(F.lit(1), F.bround(implied, 0).cast("int")))
    score = F.bround(d[2] - d[0], 2).cast("double")
    return out.select(
        "review_id",
        _label_name(F.col("_cls")).alias("sentiment"),
        conf.alias("confidence"),
        "p_negative", "p_neutral", "p_positive",
        score.alias("score"),
        stars.cast("int").alias("stars"),
        F.coalesce(F.transform(F.slice(F.col("_h"), 1, triggers), lambda x: x["t"]),
                   F.array().cast("array<string>")).alias("trigger_terms"),
    )
