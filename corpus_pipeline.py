"""Prepare a text corpus for language-model training, in five stages.

Each stage takes the documents that the stage before kept and returns documents with the same
columns; the last one returns their token ids. Between stages, documents are written as
Parquet and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.jaccard import jaccard_groups
from shoplens.llm.language import UNKNOWN, identify_language, training_samples
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.pieces import MODEL, encode_pieces
from shoplens.llm.repeats import remove_repeats
from shoplens.llm.textbytes import tokenizer_file
from shoplens.session import run_dir

NEAR_WORDS = 5
NEAR_PERCENT = 80
REPEAT_BYTES = 200


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns a stage works on, with whole rows beside them, so that no other column can clash."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty and letterless texts. Without any labelled text, others stay."""
    samples = training_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = identify_language(_packed(docs, "text"), samples)
    return found.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    groups = jaccard_groups(docs, NEAR_WORDS, NEAR_PERCENT).select("doc_id", "component_id").checkpoint()
    kept = groups.where("doc_id is null or doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("rows")).checkpoint()
    if not kept.where("rows > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; n_chars follows the text."""
    found = remove_repeats(_packed(docs, "doc_id", "text"), REPEAT_BYTES)
    left = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("�"), F.lit(""))
    found = found.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(f"document.`{c}`") for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(_packed(docs, "doc_id", "source", "text")).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with begin and end id."""
    found = encode_pieces(docs.select("doc_id", "source", "text"), tokenizer_file(MODEL))
    return found.select("doc_id", "source", (F.length("piece_ids") / 4).cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("keep documents in known languages", keep_known_languages),
    ("keep one of each near-duplicate group", keep_one_of_each_group),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources to target weights", mix_to_weights),
    ("encode as token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
