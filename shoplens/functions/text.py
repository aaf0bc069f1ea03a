"""Review-text rules as Column expressions: topics, keyword sentiment, complaint themes,
star parsing and sentiment labels. Keyword matching is plain substring matching on the
lower-cased text (so 'late' also hits 'plate'), exactly as the shop's rules define it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.columns import matching_words, substring_any

# Service topics and their keywords, in the order topics are reported.
TOPIC_KEYWORDS: dict[str, tuple[str, ...]] = {
    "Delivery & Logistics": (
        "delivery", "driver", "package", "arrived", "shipping", "late", "courier", "door", "tracking", "delivered",
    ),
    "Product Quality": (
        "quality", "broke", "broken", "defective", "cheap", "damaged", "material", "works", "plastic", "durability",
    ),
    "Customer Support": (
        "customer service", "support", "help", "chat", "email", "rude", "agent", "call", "refund", "returned",
        "return",
    ),
    "Pricing & Billing": (
        "price", "cost", "charge", "charged", "expensive", "money", "worth", "discount", "bill", "payment",
    ),
    "Account & App": (
        "account", "login", "password", "frozen", "app", "website", "verification", "blocked", "otp", "register",
    ),
}
GENERAL_TOPIC = "General"

# Word lists of the rule-based sentiment fallback, in their reporting order.
NEGATIVE_WORDS = ("terrible", "worst", "bad", "poor", "broken", "scam", "waste", "hate", "refuse", "never")
POSITIVE_WORDS = ("great", "excellent", "amazing", "love", "best", "fast", "good", "perfect", "awesome", "nice")

# Complaint themes of negative reviews and their keywords.
DELIVERY_COMPLAINT_WORDS = ("delivery", "driver", "courier", "late", "package", "lost", "door")
QUALITY_COMPLAINT_WORDS = ("broken", "defective", "cheap", "damaged", "poor quality", "waste")
SUPPORT_COMPLAINT_WORDS = ("customer service", "refund", "return", "support", "rude", "agent", "refused")

SENTIMENT_LABELS = ("Negative", "Neutral", "Positive")


def topics(text: Column) -> Column:
    """Matching topics in fixed order; ``['General']`` when none (or null/empty text)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    found = F.filter(
        F.array(*[F.when(substring_any(low, words), F.lit(name)) for name, words in TOPIC_KEYWORDS.items()]),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(GENERAL_TOPIC)))


def sentiment_label(stars: Column) -> Column:
    return F.when(stars <= 2, F.lit("Negative")).when(stars == 3, F.lit("Neutral")).otherwise(F.lit("Positive"))


def sentiment_target(stars: Column) -> Column:
    return F.when(stars <= 2, F.lit(0)).when(stars == 3, F.lit(1)).otherwise(F.lit(2)).cast("int")


def extract_stars(rating: Column) -> Column:
    """Digit after 'rated' (+ optional white space, case ignored), else the first digit, else null."""
    after_rated = F.regexp_extract(rating, r"(?i)rated\s*([0-9])", 1)
    first_digit = F.regexp_extract(rating, r"([0-9])", 1)
    pick = F.when(after_rated != "", after_rated).when(first_digit != "", first_digit)
    return pick.cast("int")


def keyword_matches(text: Column) -> tuple[Column, Column]:
    """(matched positive words, matched negative words) on lower-cased text, null as empty."""
    low = F.lower(F.coalesce(text, F.lit("")))
    return matching_words(low, POSITIVE_WORDS), matching_words(low, NEGATIVE_WORDS)


def folded_text(text: Column) -> Column:
    """Lower case, without white space around, each inner run of spaces, tabs and line breaks as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r\f\x0B]+", " "))
