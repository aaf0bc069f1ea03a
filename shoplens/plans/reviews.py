"""Jobs over the shop's own product reviews.

The catalogue is small (at most 20,000 products), so Spark's size-checked planning
broadcasts it in joins with reviews; everything else is per-row Column logic or a single global
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    as_datetime,
    days_before,
    exact_mean,
    round_half_even,
    round_half_up,
    substring_any,
    ts_lit,
    word_count,
)
from shoplens.functions.text import (
    DELIVERY_COMPLAINT_WORDS,
    QUALITY_COMPLAINT_WORDS,
    SUPPORT_COMPLAINT_WORDS,
    TOPIC_KEYWORDS,
    keyword_matches,
    sentiment_label,
    sentiment_target,
    topics,
)
from shoplens.operators.topk import newest_matching
from shoplens.sources.tables import ShopTables, shop_tables


def catalogue(products: DataFrame, *cols: str) -> DataFrame:
    """Product columns for a join.

    The catalogue is small (capped at 20,000 products), so Spark's size check broadcasts
    it; no hint is forced, so an unexpectedly large catalogue falls back to a shuffle join.
    """
    return products.select(*cols)


# ---------------------------------------------------------------- summary KPIs


def review_summary_frame(reviews: DataFrame) -> DataFrame:
    r = F.col("rating")
    total = F.count(F.lit(1))
    pos = F.count_if(r >= 4)
    return reviews.agg(
        total.cast("long").alias("total_reviews"),
        round_half_up(exact_mean(r.cast("decimal(12,0)")), 2).alias("avg_rating"),
        round_half_up(exact_mean(F.col("sentiment_score")), 2).alias("avg_sentiment"),
        pos.cast("long").alias("positive_count"),
        F.count_if(r == 3).cast("long").alias("neutral_count"),
        F.count_if(r <= 2).cast("long").alias("negative_count"),
        *[F.count_if(r == k).cast("long").alias(f"star_{k}") for k in range(1, 6)],
        F.when(total > 0, pos.cast("double") * 100.0 / total).otherwise(F.lit(0.0)).alias("positive_ratio_pct"),
    )


def review_summary(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Count, average rating and sentiment, sentiment buckets, star distribution, positive share."""
    return review_summary_frame(shop_tables(spark, source).reviews)


def reviews_by_category(spark: SparkSession, source: str | ShopTables, min_reviews: int = 2) -> DataFrame:
    """Review count, average rating and average sentiment per product category (≥ 2 reviews)."""
    t = shop_tables(spark, source)
    j = t.reviews.select("product_id", "rating", "sentiment_score").join(
        catalogue(t.products, "product_id", "category"), "product_id"
    )
    g = j.groupBy(F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category_name")).agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        round_half_up(exact_mean(F.col("rating").cast("decimal(12,0)")), 2).alias("avg_rating"),
        round_half_up(exact_mean(F.col("sentiment_score")), 2).alias("avg_sentiment"),
    )
    return g.where(F.col("review_count") >= min_reviews).orderBy(F.col("review_count").desc(), "category_name")


# ---------------------------------------------------------------- review lists and cards


def recent_reviews_frame(
    t: ShopTables, star: int | None = None, sentiment: str | None = None, term: str | None = None, limit: int = 50
) -> DataFrame:
    r = t.reviews
    if star is not None:
        r = r.where(F.col("rating") == int(star))
    if sentiment == "Positive":
        r = r.where(F.col("rating") >= 4)
    elif sentiment == "Neutral":
        r = r.where(F.col("rating") == 3)
    elif sentiment == "Negative":
        r = r.where(F.col("rating") <= 2)
    j = r.join(catalogue(t.products, "product_id", "product_name", F.col("category").alias("category_name")), "product_id")
    if term:
        # Literal, case-insensitive substring: no LIKE pattern, so % and _ stay literal.
        needle = F.lower(F.lit(term))
        j = j.where(
            F.coalesce(F.contains(F.lower(F.col("review_text")), needle), F.lit(False))
            | F.coalesce(F.contains(F.lower(F.col("product_name")), needle), F.lit(False))
        )
    shoppers = t.shoppers.select("customer_id", "customer_code", "city")

    def match(cand: DataFrame) -> DataFrame:
        return cand.join(shoppers, "customer_id").select(
            "review_id", "rating", "review_text", F.col("sentiment_score").cast("double").alias("sentiment_score"),
            "review_date", "is_verified", "product_id", "product_name", "category_name", "customer_id",
            "customer_code", "city",
        )

    # Newest candidates first (per-task top-k); only they are joined with the shoppers.
    return newest_matching(j, [F.col("review_date").desc(), F.col("review_id").desc()], limit, match)


def recent_reviews(
    spark: SparkSession,
    source: str | ShopTables,
    star: int | None = None,
    sentiment: str | None = None,
    term: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Newest reviews with product and shopper context, filtered by star, bucket and search term."""
    return recent_reviews_frame(shop_tables(spark, source), star, sentiment, term, limit)


def _empty_if_null(name: str):
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def review_cards(
    spark: SparkSession,
    source: str | ShopTables,
    star: int | None = None,
    sentiment: str | None = None,
    term: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Display strings for review cards (star bar, sentiment text, shopper, product, snippet)."""
    rr = recent_reviews_frame(shop_tables(spark, source), star, sentiment, term, limit)
    rating = F.col("rating")
    e = _empty_if_null
    text = F.regexp_replace(e("review_text"), r"\r\n|[\n\x0B\f\r\x{85}\x{2028}\x{2029}]", " ")
    return rr.select(
        "review_id",
        F.concat(F.repeat(F.lit("★"), rating), F.repeat(F.lit("☆"), F.greatest(F.lit(0), 5 - rating))).alias(
            "stars_display"
        ),
        F.concat(
            sentiment_label(rating), F.lit(" ("),
            F.format_string("%+.2f", F.coalesce(F.col("sentiment_score"), F.lit(0.0))), F.lit(")"),
        ).alias("sentiment_text"),
        F.concat(e("customer_code"), F.lit(" ("), e("city"), F.lit(")")).alias("customer_text"),
        F.concat(F.substring(e("product_name"), 1, 28), F.lit(" | "), e("category_name")).alias("product_text"),
        F.concat(F.substring(text, 1, 80), F.when(F.length(text) > 80, F.lit("...")).otherwise(F.lit(""))).alias(
            "snippet"
        ),
        F.date_format("review_date", "yyyy-MM-dd").alias("date_text"),
    )


# ---------------------------------------------------------------- per-review rules


def sentiment_labels(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Star rating → sentiment label, class number and rating-derived score."""
    r = shop_tables(spark, source).reviews
    rating = F.col("rating")
    return r.select(
        "review_id", "rating",
        sentiment_label(rating).alias("sentiment_label"),
        sentiment_target(rating).alias("sentiment_target"),
        round_half_even((rating - 3) / 2.0, 2).alias("rating_score"),
    )


def review_topics(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Service topics each review mentions (fixed keyword lists) and its primary topic."""
    r = shop_tables(spark, source).reviews
    return r.select("review_id", topics(F.col("review_text")).alias("topics")).select(
        "review_id", "topics", F.element_at("topics", 1).alias("primary_topic")
    )


def keyword_sentiment_frame(reviews: DataFrame, *more: str) -> DataFrame:
    """Keyword sentiment of each review, with ``more`` of its columns."""
    pos_words, neg_words = keyword_matches(F.col("review_text"))
    r = reviews.select("review_id", *more, pos_words.alias("matched_positive"), neg_words.alias("matched_negative"))
    pos, neg = F.size("matched_positive"), F.size("matched_negative")
    label = F.when(pos > neg, F.lit("Positive")).when(neg > pos, F.lit("Negative")).otherwise(F.lit("Neutral"))
    is_pos = pos > neg
    return r.select(
        "review_id",
        label.alias("sentiment"),
        F.when(pos > neg, 0.8).when(neg > pos, -0.8).otherwise(0.0).alias("score"),
        F.when(pos > neg, 5).when(neg > pos, 1).otherwise(3).cast("int").alias("stars"),
        F.lit(0.75).alias("confidence"),
        F.when(is_pos, 0.1).otherwise(0.8).alias("prob_negative"),
        F.lit(0.1).alias("prob_neutral"),
        F.when(is_pos, 0.8).otherwise(0.1).alias("prob_positive"),
        "matched_positive",
        "matched_negative",
        *more,
    )


def keyword_sentiment(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Rule-based sentiment from fixed positive/negative word lists (fallback without a model)."""
    return keyword_sentiment_frame(shop_tables(spark, source).reviews)


def complaint_themes_frame(reviews: DataFrame, as_of, days: int = 60) -> DataFrame:
    since = days_before(as_datetime(as_of), days)
    r = reviews.where(
        (F.col("rating") <= 2) & F.col("review_text").isNotNull() & (F.col("review_date") >= ts_lit(since))
    )
    low = F.lower(F.col("review_text"))
    return r.select(
        "review_id", "review_date",
        substring_any(low, DELIVERY_COMPLAINT_WORDS).alias("is_delivery"),
        substring_any(low, QUALITY_COMPLAINT_WORDS).alias("is_quality"),
        substring_any(low, SUPPORT_COMPLAINT_WORDS).alias("is_support"),
    )


def complaint_themes(spark: SparkSession, source: str | ShopTables, as_of=None) -> DataFrame:
    """Recent negative reviews flagged for delivery, quality and support complaints."""
    return complaint_themes_frame(shop_tables(spark, source).reviews, as_of)


def review_word_count_quantiles(
    spark: SparkSession,
    source: str | ShopTables,
    probabilities: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate word-count quantiles of review texts (rank error ≤ 1/accuracy of n).

    ``percentile_approx`` merges per-partition quantile sketches, so the whole corpus
    is summarised with one small partial aggregate per task.
    """
    r = shop_tables(spark, source).reviews.select(word_count(F.col("review_text")).alias("wc"))
    q = r.agg(F.percentile_approx("wc", list(probabilities), accuracy).alias("q"))
    # An empty corpus has no quantiles: each p is still reported, with a null value.
    values = F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("long"), len(probabilities)))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), values.alias("w"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double").alias("p"), F.col("w").cast("long").alias("word_count"))


# ---------------------------------------------------------------- reference SQL

REVIEW_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_reviews, round(avg(rating), 2)::DOUBLE AS avg_rating,
       round(avg(sentiment_score), 2)::DOUBLE AS avg_sentiment,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS positive_count,
       count(*) FILTER (WHERE rating = 3)::BIGINT AS neutral_count,
       count(*) FILTER (WHERE rating <= 2)::BIGINT AS negative_count,
       count(*) FILTER (WHERE rating = 1)::BIGINT AS star_1, count(*) FILTER (WHERE rating = 2)::BIGINT AS star_2,
       count(*) FILTER (WHERE rating = 3)::BIGINT AS star_3, count(*) FILTER (WHERE rating = 4)::BIGINT AS star_4,
       count(*) FILTER (WHERE rating = 5)::BIGINT AS star_5,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE rating >= 4))::DOUBLE * 100 / count(*) ELSE 0 END::DOUBLE
         AS positive_ratio_pct
FROM reviews
"""

REVIEWS_BY_CATEGORY_SQL = """
SELECT coalesce(p.category, 'Uncategorized') AS category_name, count(*)::BIGINT AS review_count,
       round(avg(r.rating), 2)::DOUBLE AS avg_rating, round(avg(r.sentiment_score), 2)::DOUBLE AS avg_sentiment
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY 1 HAVING count(*) >= 2
ORDER BY review_count DESC, category_name
"""

RECENT_REVIEWS_SQL = """
SELECT r.review_id, r.rating, r.review_text, r.sentiment_score::DOUBLE AS sentiment_score, r.review_date,
       r.is_verified, r.product_id, p.product_name, p.category AS category_name, r.customer_id, c.customer_code, c.city
FROM reviews r JOIN products p ON r.product_id = p.product_id JOIN shoppers c ON r.customer_id = c.customer_id
ORDER BY r.review_date DESC, r.review_id DESC
LIMIT 50
"""

REVIEW_CARDS_SQL = """
WITH rr AS (""" + RECENT_REVIEWS_SQL + """)
SELECT review_id,
       repeat('★', rating) || repeat('☆', greatest(0, 5 - rating)) AS stars_display,
       CASE WHEN rating >= 4 THEN 'Positive' WHEN rating <= 2 THEN 'Negative' ELSE 'Neutral' END || ' ('
         || CASE WHEN coalesce(sentiment_score, 0) >= 0 THEN '+' ELSE '-' END
         || printf('%.2f', abs(coalesce(sentiment_score, 0))) || ')' AS sentiment_text,
       coalesce(customer_code, '') || ' (' || coalesce(city, '') || ')' AS customer_text,
       substr(coalesce(product_name, ''), 1, 28) || ' | ' || coalesce(category_name, '') AS product_text,
       substr(line, 1, 80) || CASE WHEN length(line) > 80 THEN '...' ELSE '' END AS snippet,
       strftime(review_date, '%Y-%m-%d') AS date_text
FROM (SELECT *, regexp_replace(coalesce(review_text, ''), '\\r\\n|[\\n\\x0B\\f\\r\\x{85}\\x{2028}\\x{2029}]', ' ', 'g') AS line FROM rr)
"""

SENTIMENT_LABELS_SQL = """
SELECT review_id, rating,
       CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment_label,
       (CASE WHEN rating <= 2 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END)::INTEGER AS sentiment_target,
       round_even((rating - 3) / 2.0, 2)::DOUBLE AS rating_score
FROM reviews
"""

_TOPIC_CASES = ",\n".join(
    "CASE WHEN " + " OR ".join(f"contains(t, '{w}')" for w in words) + f" THEN '{name}' END"
    for name, words in TOPIC_KEYWORDS.items()
)

REVIEW_TOPICS_SQL = f"""
WITH x AS (
  SELECT review_id, list_filter([{_TOPIC_CASES}], lambda v: v IS NOT NULL) AS found
  FROM (SELECT review_id, lower(coalesce(review_text, '')) AS t FROM reviews)
)
SELECT review_id, CASE WHEN len(found) > 0 THEN found ELSE ['General'] END AS topics,
       CASE WHEN len(found) > 0 THEN found[1] ELSE 'General' END AS primary_topic
FROM x
"""

COMPLAINT_THEMES_SQL = """
SELECT review_id, review_date,
  (contains(lower(review_text), 'delivery') OR contains(lower(review_text), 'driver')
   OR contains(lower(review_text), 'courier') OR contains(lower(review_text), 'late')
   OR contains(lower(review_text), 'package') OR contains(lower(review_text), 'lost')
   OR contains(lower(review_text), 'door')) AS is_delivery,
  (contains(lower(review_text), 'broken') OR contains(lower(review_text), 'defective')
   OR contains(lower(review_text), 'cheap') OR contains(lower(review_text), 'damaged')
   OR contains(lower(review_text), 'poor quality') OR contains(lower(review_text), 'waste')) AS is_quality,
  (contains(lower(review_text), 'customer service') OR contains(lower(review_text), 'refund')
   OR contains(lower(review_text), 'return') OR contains(lower(review_text), 'support')
   OR contains(lower(review_text), 'rude') OR contains(lower(review_text), 'agent')
   OR contains(lower(review_text), 'refused')) AS is_support
FROM reviews
WHERE rating <= 2 AND review_text IS NOT NULL AND review_date >= TIMESTAMP '2024-07-01' - INTERVAL 60 DAY
"""
