"""Reader for the raw review export as delivered by the review site (CSV or Parquet).

Every column is read as a string with a declared schema: nothing is inferred, the CSV
header row is skipped and columns are taken by position (so stray spaces in header names
do not matter), malformed CSV lines are dropped rather than failing the load, and quoted
fields may span lines (review texts contain line breaks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import SCHEMAS

REVIEW_EXPORT_SCHEMA = SCHEMAS["review_feed"]

# Header names of the site's CSV export, in file order, and the column each maps to.
CSV_HEADER_COLUMNS = {
    "Reviewer Name": "reviewer_name",
    "Profile Link": "profile_link",
    "Country": "country",
    "Review Count": "review_count",
    "Review Date": "review_date",
    "Rating": "rating",
    "Review Title": "review_title",
    "Review Text": "review_text",
    "Date of Experience": "date_of_experience",
}


def read_review_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export (header row, quoted multi-line fields) into the all-string schema; fields missing at a line's end are null."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(REVIEW_EXPORT_SCHEMA)
        .csv(path)
    )


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export from Parquet or CSV (by file extension) with the all-string schema."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_review_export_csv(spark, path)
    return spark.read.schema(REVIEW_EXPORT_SCHEMA).parquet(path)
