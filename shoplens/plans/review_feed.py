"""Jobs over the raw review export: load and clean it for training, profile it, summarise
the cleaned corpus and draw a reproducible sample.

Histograms (stars, labels, topics, countries) are computed in one pass: every row emits
one (metric, bucket) pair per histogram through an ``explode`` and a single partially
aggregated ``groupBy(metric, bucket)`` counts them all.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import round_half_even, word_count
from shoplens.functions.text import extract_stars, sentiment_label, sentiment_target, topics
from shoplens.session import shared_dir
from shoplens.sources.tables import ShopTables, shop_tables

CLEAN_COLUMNS = (
    "reviewer_name", "country", "stars", "review_title", "review_text", "full_text", "sentiment_label",
    "sentiment_target", "sentiment_score", "topics", "primary_topic", "review_ts",
)
DEFAULT_REVIEWER = "Anonymous Customer"
DEFAULT_COUNTRY = "US"
MIN_TEXT_CHARS = 3
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_review_ts(col: Column) -> Column:
    """ISO date or date-time ('T' or space, optional fraction and 'Z'); null if unparseable."""
    text = F.trim(col)
    return F.when(text.rlike(ISO_TIME), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def clean_review_feed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a parseable star rating and a combined text longer than 3 characters."""
    stars = extract_stars(F.col("rating"))
    full = _strip(F.concat(F.coalesce(F.col("review_title"), F.lit("")), F.lit(". "),
                           F.coalesce(F.col("review_text"), F.lit(""))))
    r = raw.select(
        F.coalesce(F.col("reviewer_name"), F.lit(DEFAULT_REVIEWER)).alias("reviewer_name"),
        F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY)).alias("country"),
        stars.alias("stars"), "review_title", "review_text", full.alias("full_text"),
        parse_review_ts(F.col("review_date")).alias("review_ts"), *keep,
    ).where(F.col("stars").isNotNull() & (F.length("full_text") > MIN_TEXT_CHARS))
    s = F.col("stars")
    return r.select(
        "reviewer_name", "country", "stars", "review_title", "review_text", "full_text",
        sentiment_label(s).alias("sentiment_label"), sentiment_target(s).alias("sentiment_target"),
        ((s - 3) / 2.0).cast("double").alias("sentiment_score"),
        topics(F.col("full_text")).alias("topics"),
        "review_ts", *keep,
    ).select(*CLEAN_COLUMNS[:10], F.element_at("topics", 1).alias("primary_topic"), "review_ts", *keep)


def with_source_position(df: DataFrame) -> DataFrame:
    """Add a stable identity of each stored row: its file's path and row index in that file.

    Exact copies of a row get different identities, and the identity does not depend on
    how files are split into tasks, so nothing has to be grouped or numbered to tell
    copies apart.
    """
    try:
        return df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                         F.col("_metadata.row_index").alias("_src_row"))
    except AnalysisException:
        # Not read from files (built in memory): positions within this frame.
        return df.select("*", F.lit("").alias("_src_file"), F.monotonically_increasing_id().alias("_src_row"))


def cleaned_reviews(spark: SparkSession, source: str | ShopTables, with_position: bool = False) -> DataFrame:
    """The cleaned export as a lazy frame (no write), optionally with each row's source position."""
    raw = shop_tables(spark, source).review_feed
    if not with_position:
        return clean_review_feed(raw)
    return clean_review_feed(with_source_position(raw), keep=("_src_file", "_src_row"))


def load_review_feed(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Clean the raw export and write it as a new Parquet table; returns the written rows.

    Each run writes to its own folder (``<output_dir>/run=<id>``) so that readers of an
    earlier table are never disturbed.
    """
    root = output_dir or f"{shared_dir(spark)}/shoplens/review_feed_clean"
    path = f"{root}/run={uuid.uuid4().hex[:12]}"
    cleaned_reviews(spark, source).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def extract_stars_job(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Star rating parsed from each raw rating string (repeated rows stay repeated)."""
    raw = shop_tables(spark, source).review_feed
    return raw.select("rating", extract_stars(F.col("rating")).alias("stars"))


def _tagger(metric: str):
    def tag(x: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), x.alias("bucket"))

    return tag


def _histograms(df: DataFrame, pairs: list[tuple[str, Column]], array_pairs: list[tuple[str, Column]] = ()) -> DataFrame:
    """Counts of (metric, bucket) for several histograms in one explode + one aggregate."""
    items = [F.array(F.struct(F.lit(m).alias("metric"), b.cast("string").alias("bucket"))) for m, b in pairs]
    items += [F.transform(arr, _tagger(m)) for m, arr in array_pairs]
    e = df.select(F.explode(F.concat(*items)).alias("h")).where(F.col("h.bucket").isNotNull())
    return e.groupBy(F.col("h.metric").alias("metric"), F.col("h.bucket").alias("bucket")).agg(
        F.count(F.lit(1)).cast("double").alias("value")
    )


def _top(h: DataFrame, metric: str, k: int, out_metric: str) -> DataFrame:
    """The k largest buckets of one histogram (ties by bucket), as a per-task top-k."""
    return (
        h.where(F.col("metric") == metric)
        .orderBy(F.col("value").desc(), F.col("bucket").asc())
        .limit(k)
        .select(F.lit(out_metric).alias("metric"), "bucket", "value")
    )


def _scalars(df: DataFrame, entries: list[tuple[str, Column]]) -> DataFrame:
    row = df.agg(*[c.alias(f"_s{i}") for i, (_, c) in enumerate(entries)])
    arr = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit("").alias("bucket"), F.col(f"_s{i}").cast("double").alias("value"))
        for i, (m, _) in enumerate(entries)
    ])
    return row.select(F.inline(arr))


def review_stats(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Size, averages, star/label/topic distributions, top countries and average length of the cleaned corpus."""
    c = cleaned_reviews(spark, source)
    scalars = _scalars(c, [
        ("total_reviews", F.count(F.lit(1))),
        ("avg_rating", round_half_even(F.avg("stars"), 2)),
        ("avg_sentiment_score", round_half_even(F.avg("sentiment_score"), 2)),
        ("avg_word_count", round_half_even(F.avg(word_count(F.col("full_text"))), 1)),
    ])
    h = _histograms(
        c, [("stars", F.col("stars")), ("sentiment", F.col("sentiment_label")), ("country", F.col("country"))],
        [("topic", F.col("topics"))],
    )
    return (
        scalars.unionByName(h.where(F.col("metric").isin("stars", "sentiment", "topic")))
        .unionByName(_top(h, "country", 5, "top_country"))
    )


def review_profile(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Profile of the raw export: star shares, labels, word-count statistics, missing fields, countries."""
    raw = shop_tables(spark, source).review_feed
    r = raw.select(
        extract_stars(F.col("rating")).alias("stars"), word_count(F.col("review_text")).alias("wc"),
        "review_text", "review_title", "country",
    )
    rated = F.col("stars").isNotNull()
    scalars = _scalars(r, [
        ("word_count_mean", F.avg("wc")),
        ("word_count_median", F.percentile(F.col("wc"), 0.5)),
        ("word_count_max", F.max("wc")),
        ("missing_text", F.count_if(F.col("review_text").isNull())),
        ("missing_title", F.count_if(F.col("review_title").isNull())),
        ("_rated", F.count_if(rated)),
    ])
    label = F.when(rated, sentiment_label(F.col("stars")))
    h = _histograms(r, [("star", F.col("stars")), ("label_count", label), ("country", F.col("country"))])
    rated_n = scalars.where(F.col("metric") == "_rated").select(F.col("value").alias("_n"))
    star_pct = h.where(F.col("metric") == "star").crossJoin(rated_n).select(
        F.lit("star_pct").alias("metric"), "bucket", round_half_even(F.col("value") * 100.0 / F.col("_n"), 2).alias("value")
    )
    return (
        scalars.where(F.col("metric") != "_rated")
        .unionByName(star_pct)
        .unionByName(h.where(F.col("metric") == "label_count"))
        .unionByName(_top(h, "country", 10, "country_count"))
    )


SAMPLE_SEED = 42


def sample_reviews(spark: SparkSession, source: str | ShopTables, n: int = 1500, seed: int = SAMPLE_SEED) -> DataFrame:
    """Reproducible uniform sample of min(n, rows) cleaned rows with text fall-backs.

    Each row gets a pseudo-random key from a seeded hash of its stored position (file and
    row index), so copies are distinct candidates and the choice depends only on the
    input and the seed; the n smallest keys are kept with a per-task top-n.
    """
    c = cleaned_reviews(spark, source, with_position=True)
    keyed = c.withColumn("_key", F.xxhash64(F.lit(seed), F.col("_src_file"), F.col("_src_row")))
    picked = keyed.orderBy("_key", "_src_file", "_src_row").limit(n)
    return picked.select(
        "reviewer_name", F.col("stars").alias("rating"),
        F.coalesce(F.col("review_title"), F.lit("")).alias("review_title"),
        F.coalesce(F.col("review_text"), F.col("full_text")).alias("review_text"),
        "sentiment_score", "country", F.col("primary_topic").alias("topic"),
    )


# ---------------------------------------------------------------- reference SQL

EXTRACT_STARS_SQL = """
SELECT rating, CAST(coalesce(nullif(regexp_extract(rating, '(?i)rated\\s*([0-9])', 1), ''),
                             nullif(regexp_extract(rating, '([0-9])', 1), '')) AS INTEGER) AS stars
FROM review_feed
"""


def _load_sql() -> str:
    from shoplens.functions.text import TOPIC_KEYWORDS

    cases = ",\n".join(
        "CASE WHEN " + " OR ".join(f"contains(lower(full_text), '{w}')" for w in words) + f" THEN '{name}' END"
        for name, words in TOPIC_KEYWORDS.items()
    )
    return f"""
WITH s AS (
  SELECT coalesce(reviewer_name, 'Anonymous Customer') AS reviewer_name, coalesce(country, 'US') AS country,
    CAST(coalesce(nullif(regexp_extract(rating, '(?i)rated\\s*([0-9])', 1), ''),
                  nullif(regexp_extract(rating, '([0-9])', 1), '')) AS INTEGER) AS stars,
    review_title, review_text,
    regexp_replace(coalesce(review_title, '') || '. ' || coalesce(review_text, ''), '^\\s+|\\s+$', '', 'g') AS full_text,
    TRY_CAST(regexp_replace(trim(review_date), 'Z$', '') AS TIMESTAMP) AS review_ts
  FROM review_feed
), k AS (
  SELECT *, list_filter([{cases}], lambda v: v IS NOT NULL) AS found FROM s
  WHERE stars IS NOT NULL AND length(full_text) > 3
)
SELECT reviewer_name, country, stars, review_title, review_text, full_text,
  CASE WHEN stars <= 2 THEN 'Negative' WHEN stars = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment_label,
  (CASE WHEN stars <= 2 THEN 0 WHEN stars = 3 THEN 1 ELSE 2 END)::INTEGER AS sentiment_target,
  ((stars - 3) / 2.0)::DOUBLE AS sentiment_score,
  CASE WHEN len(found) > 0 THEN found ELSE ['General'] END AS topics,
  CASE WHEN len(found) > 0 THEN found[1] ELSE 'General' END AS primary_topic,
  review_ts
FROM k
"""


LOAD_REVIEW_FEED_SQL = _load_sql()

REVIEW_STATS_SQL = """
WITH c AS (""" + LOAD_REVIEW_FEED_SQL + """), h AS (
  SELECT 'stars' AS metric, CAST(stars AS VARCHAR) AS bucket, count(*)::DOUBLE AS value FROM c GROUP BY 2
  UNION ALL SELECT 'sentiment', sentiment_label, count(*)::DOUBLE FROM c GROUP BY 2
  UNION ALL SELECT 'topic', t, count(*)::DOUBLE FROM (SELECT unnest(topics) AS t FROM c) GROUP BY 2
), countries AS (
  SELECT country AS bucket, count(*)::DOUBLE AS value FROM c GROUP BY 1 ORDER BY value DESC, bucket LIMIT 5
)
SELECT 'total_reviews' AS metric, '' AS bucket, count(*)::DOUBLE AS value FROM c
UNION ALL SELECT 'avg_rating', '', round_even(avg(stars), 2) FROM c
UNION ALL SELECT 'avg_sentiment_score', '', round_even(avg(sentiment_score), 2) FROM c
UNION ALL SELECT 'avg_word_count', '', round_even(avg(CASE WHEN trim(full_text) = '' THEN 0
  ELSE len(regexp_split_to_array(trim(full_text), '\\s+')) END), 1) FROM c
UNION ALL SELECT * FROM h
UNION ALL SELECT 'top_country', bucket, value FROM countries
"""
