"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Alternating large and small stars: every node is linked to the smallest node in its
    neighbourhood until nothing changes, in a logarithmic number of rounds for chains and
    one or two for stars. Each round is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "least as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").selectExpr("b as a", "least as b").unionByName(least.selectExpr("a", "least as b"))
        links = small.distinct().checkpoint()
        if (now := _state(links)) == state:
            return links.selectExpr("a as node", "b as component").unionByName(links.selectExpr("b as node", "b as component").distinct())
        state = now


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
