"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of all words, but never more than a maximum number of
its own epochs; what a source can't take goes to the others in proportion to their weights.
A target above the source's size repeats whole documents; the fraction of an epoch that is
left takes documents in a seeded hash order until the target is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.textbytes import keeps_other_columns
from shoplens.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
BROADCAST_SOURCES = 100_000
_KEY_BITS, _STEP_BITS = 62, 12


def n_words(text: str = "text") -> Column:
    """Number of runs without ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target of each source, from its source_size (one row a source).

    Weights go to the sources in code-point order (null last) and repeat. A source is capped
    if its cap per weight is at most the level that the remaining words give the remaining
    weights; in the order of cap per weight, one pass finds all capped sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size").cast("double") * max_epochs)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = weighted.withColumn("capped", F.col("cap") * weight_left <= F.col("weight") * left)
    spare = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(F.col("cap"), F.col("weight") * spare / sharing))
    return capped.select("source", "source_size", target.alias("target"))


def _crossing(parts: DataFrame) -> DataFrame:
    """For each source, the part in whose words the running sum first reaches `need`; need becomes what is left for it."""
    running = F.sum("words").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn("running", running).where("running - words < need and need <= running").selectExpr("source", "part", "need - (running - words) as need", "words")


def mix_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How each source is taken: source_size, target, epochs (whole repetitions of each document), and for the fraction
    of an epoch `last_key`: documents with a smaller mix_key are taken once more, those at it take `last_words` together.

    `sized` has source, size and mix_key. The place in the hash order is found by summing
    words over ever finer ranges of keys, so no task sorts a source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_epochs)
    words = F.round("target").cast("long")
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long"))
    plan = plan.withColumn("need", words - F.col("epochs") * F.col("source_size")).checkpoint()
    at = plan.where("need > 0").select("source", "need", F.lit(0).cast("long").alias("part"))
    shift = _KEY_BITS
    for step in (_STEP_BITS, _STEP_BITS, shift - 2 * _STEP_BITS):
        inside = sized.join(_small(at.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("mix_key", shift) == F.col("part")))
        shift -= step
        finer = inside.groupBy("source", F.shiftright("mix_key", shift).alias("part")).agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        at = _crossing(finer).checkpoint()
    last = at.select(F.col("source").alias("of"), F.col("part").alias("last_key"), F.col("need").alias("last_words"), F.col("words").alias("last_size"))
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "need")


def _small(sources: DataFrame) -> DataFrame:
    """Broadcast a table of one row a source only if it is known to be small."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumn("mix_key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2))


@keeps_other_columns("doc_id", "source", "size")
def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Add source_size, target and taken to documents with doc_id, source and size (words).

    taken counts the words that the mix takes of a document: whole repetitions, and for one
    document of a source just the words that its target still lacks, so each source meets its
    target to the word. Repeated rows count each; rows with equal ids at the end of the
    fraction share what is lacking. Empty documents take nothing; a null source is a source.
    Columns with the names of the added ones are replaced.
    """
    docs = _keyed(sized.drop("source_size", "target", "taken", "epochs", "last_key", "last_words", "last_size"), seed)
    narrow = docs.select("source", "size", "mix_key")
    plan = mix_plan(narrow, weights, max_epochs).checkpoint().withColumnRenamed("source", "of")
    more = F.when(F.col("mix_key") < F.col("last_key"), F.col("size"))
    more = more.when(F.col("mix_key") == F.col("last_key"), F.floor(F.col("last_words") * F.col("size") / F.col("last_size")))
    taken = F.col("epochs") * F.col("size") + F.coalesce(more, F.lit(0))
    joined = docs.join(_small(plan), F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("taken", taken.cast("long")).drop("of", "mix_key", "epochs", "last_key", "last_words", "last_size")


@keeps_other_columns("doc_id", "source", "text")
def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: whole documents, repeated or left out as their source's target asks.

    The one document of a source that the target takes in part is taken whole if that is the
    nearer choice. Columns stay as they are.
    """
    columns = docs.columns
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", n_words().alias("size")).checkpoint()
    taken = mix_plan(_keyed(sizes, seed).select("source", "size", "mix_key"), weights, max_epochs).checkpoint()
    rules = taken.select(F.struct("source", "epochs", "last_key", "last_words", "last_size").alias("mix_rule"))
    keyed = _keyed(docs, seed)
    once_more = (F.col("mix_key") < F.col("mix_rule.last_key")) | ((F.col("mix_key") == F.col("mix_rule.last_key")) & (F.col("mix_rule.last_words") * 2 >= F.col("mix_rule.last_size")))
    copies = F.col("mix_rule.epochs") + F.coalesce(once_more, F.lit(False)).cast("long")
    joined = keyed.join(_small(rules), keyed["source"].eqNullSafe(F.col("mix_rule.source"))).withColumn("mix_copies", copies).where("mix_copies > 0")
    return joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select(*[F.col(f"`{c}`") for c in columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, with the sources' weights and caps."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", n_words().alias("size")).checkpoint()
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
