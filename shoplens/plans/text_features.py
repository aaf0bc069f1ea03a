"""TF-IDF term weights over words and adjacent word pairs, as Spark jobs.

Tokens are maximal runs of two or more Unicode letters, digits or underscores in the
lower-cased text; English stop words are removed (``StopWordsRemover``); terms are the
remaining tokens plus adjacent pairs (``NGram``). Weights use a sublinear term frequency
and a smoothed inverse document frequency, scaled to unit length per document:

    raw = (1 + ln tf) · (ln((1 + n) / (1 + df)) + 1),   weight = raw / ‖raw‖₂

Everything is computed in long form (document, term, tf): term totals and document
frequencies are partially aggregated per term, the vocabulary (the 5,000 most frequent
terms, ties by term) is a bounded table that is broadcast, and the per-document norm is
a window over one document's terms.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import ShopTables, shop_tables

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
VOCABULARY_SIZE = 5000

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself", "yourselves",
    "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to", "from", "up",
    "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've",
    "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)


def doc_terms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf) for every term occurring in a document.

    Whole texts are dealt by id before they are cut, so all that is counted or scaled by
    document stays where it is; terms would take many times the room on their way.
    """
    # A number of partitions of its own keeps short texts, whose terms are much more, from being put into few tasks.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tok = docs.select(id_col, text_col).repartition(partitions, id_col).select(
        F.col(id_col), F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0).alias("_tokens")
    )
    tok = StopWordsRemover(inputCol="_tokens", outputCol="_kept", stopWords=list(ENGLISH_STOP_WORDS)).transform(tok)
    tok = NGram(n=2, inputCol="_kept", outputCol="_pairs").transform(tok)
    terms = tok.select(F.col(id_col), F.explode(F.concat("_kept", "_pairs")).alias("term"))
    return terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(terms: DataFrame, n_docs: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """(term, idx, idf) of the ``size`` most frequent terms (ties by term), idx 0-based.

    ``n_docs`` is a one-row frame with column ``n`` (documents in the fitting corpus).
    """
    totals = terms.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_df"))
    top = totals.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(size)
    # At most `size` rows: a single ordered window over them is small by construction.
    ranked = top.withColumn("idx", (F.row_number().over(Window.orderBy(F.col("_total").desc(), "term")) - 1).cast("int"))
    return ranked.crossJoin(n_docs).select(
        "term", "idx", (F.log((1.0 + F.col("n")) / (1.0 + F.col("_df"))) + 1.0).alias("idf")
    )


def apply_vocabulary(terms: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, idx, weight): unit-length sublinear TF-IDF weights of vocabulary terms."""
    j = terms.join(F.broadcast(vocabulary), "term")
    raw = (1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")
    w = j.select(id_col, "term", "idx", raw.alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", "idx", (F.col("_raw") / norm).alias("weight"))


def review_tfidf(spark: SparkSession, source: str | ShopTables, vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Term weights of shop reviews (non-null text) over words and word pairs."""
    docs = shop_tables(spark, source).reviews.where(F.col("review_text").isNotNull()).select("review_id", "review_text")
    terms = doc_terms(docs, "review_id", "review_text")
    vocab = fit_vocabulary(terms, docs.agg(F.count(F.lit(1)).alias("n")), vocabulary_size)
    return apply_vocabulary(terms, vocab, "review_id").select("review_id", "term", "weight")


def _tfidf_sql() -> str:
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"""
WITH d AS (SELECT review_id, review_text FROM reviews WHERE review_text IS NOT NULL),
tok AS (
  SELECT review_id, list_filter(regexp_extract_all(lower(review_text), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                                lambda w: NOT list_contains([{stop}], w)) AS kept
  FROM d
), terms AS (
  SELECT review_id, unnest(kept) AS term FROM tok
  UNION ALL
  SELECT review_id, kept[i] || ' ' || kept[i + 1] AS term
  FROM (SELECT review_id, kept, unnest(range(1, len(kept))) AS i FROM tok WHERE len(kept) >= 2)
), tf AS (SELECT review_id, term, count(*) AS tf FROM terms GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM d),
vocab AS (
  SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf
  FROM tf, n GROUP BY term, n ORDER BY sum(tf) DESC, term LIMIT 5000
), raw AS (
  SELECT review_id, term, (1 + ln(tf)) * idf AS r FROM tf JOIN vocab USING (term)
)
SELECT review_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY review_id)) AS weight FROM raw
"""


REVIEW_TFIDF_SQL = _tfidf_sql()
