"""URL filter: explicit rules first, gradient-boosted trees on lexical features for the rest.

The URLs that a rule decides are the labelled ones; the trees learn from them how allowed
and blocked addresses look and judge the URLs that no rule fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.textbytes import keeps_other_columns
from shoplens.session import shared_dir

TRAINING_ROWS = 20_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains and paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

FEATURES = ("url_length", "host_length", "host_depth", "path_depth", "digit_share", "url_entropy", "n_parameters", "blocked_suffix_share")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without `://` or a URL."""
    address = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.translate(F.regexp_extract(address, "^([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower())
    path = F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matching_rule(rules: Sequence[Rule], value: str) -> Column:
    """Of the longest rule that fits host and path, its text or verdict; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def with_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of each URL; its host and path must be there."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.length(text).cast("double")
    share = lambda sign: (length - F.length(F.replace(text, sign, F.lit("")))) / length
    signs = F.transform(F.array_distinct(F.split(text, "")), lambda sign: F.when(sign != "", share(sign)))
    entropy = F.aggregate(signs, F.lit(0.0), lambda total, part: total - F.coalesce(F.when(part > 0, part * F.log2(part)), F.lit(0.0)))
    count = lambda column, pattern: F.regexp_count(column, F.lit(pattern)).cast("double")
    return pages.withColumns(
        {
            "url_length": length,
            "host_length": F.length("host").cast("double"),
            "host_depth": count(F.col("host"), "[.]"),
            "path_depth": count(F.col("path"), "/+[^/]"),
            "digit_share": F.when(length > 0, count(text, "[0-9]") / length).otherwise(0.0),
            "url_entropy": entropy,
            "n_parameters": count(text, "[?&][^=&#]+"),
            "host_suffix": F.substring_index("host", ".", -1),
        }
    )


def _suffix_shares(training: DataFrame) -> Column:
    """Smoothed share of blocked URLs among the training rows of a host's last label, as a lookup; others get the overall share."""
    rows = training.groupBy("host_suffix").agg(F.avg("label").alias("share"), F.count("*").alias("n")).collect()
    total = sum(row["n"] for row in rows)
    overall = sum(row["share"] * row["n"] for row in rows) / total
    known = F.create_map(*[F.lit(x) for row in rows for x in (row["host_suffix"], (row["share"] * row["n"] + 10 * overall) / (row["n"] + 10))])
    return F.coalesce(F.element_at(known, F.col("host_suffix")), F.lit(overall))


@keeps_other_columns("page_id", "url")
def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add host, path, rule and verdict to pages.

    The longest fitting rule decides. For other URLs a boosted-tree model decides, trained
    on at most `training_rows` URLs that a rule decides, chosen by a hash of their key. If
    the rules give those URLs one verdict only, it holds for all; without any, URLs are
    allowed. A null or empty URL has no host and is judged like any other. Columns with the
    names of the added ones are replaced; all rows stay.
    """
    shared_dir(pages.sparkSession)
    judged = with_host_and_path(pages.drop("rule", "verdict", "host", "path"), "url")
    judged = judged.withColumns({"rule": matching_rule(rules, "text"), "rule_verdict": matching_rule(rules, "verdict")})
    labelled = judged.where("rule_verdict is not null").orderBy(F.xxhash64("page_id"), "url").limit(training_rows)
    labelled = with_features(labelled.select("url", "host", "path", (F.col("rule_verdict") == "block").cast("double").alias("label"))).coalesce(1).checkpoint()
    classes = [row["label"] for row in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        only = "block" if classes == [1.0] else "allow"
        return judged.withColumn("verdict", F.coalesce("rule_verdict", F.lit(only))).drop("rule_verdict")
    share = _suffix_shares(labelled)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="url_features")
    trees = GBTClassifier(featuresCol="url_features", labelCol="label", predictionCol="url_class", maxIter=10, maxDepth=4, seed=11)
    trees = trees.setRawPredictionCol("url_raw").setProbabilityCol("url_probability")
    model = trees.fit(assembler.transform(labelled.withColumn("blocked_suffix_share", share)).select("url_features", "label"))
    scored = model.transform(assembler.transform(with_features(judged).withColumn("blocked_suffix_share", share)))
    by_trees = F.when(F.col("url_class") == 1.0, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("rule_verdict", by_trees)).select(*judged.drop("rule_verdict").columns, "verdict")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for the URL of every page, with the rule that gave it if there is one."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
