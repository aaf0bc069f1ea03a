"""Phrases of two and more words that occur together more often than by chance.

Pairs of neighbouring units are counted, first of words and then, again and again, of the
frequent phrases that the pairs made: two phrases of k words that overlap in all but one make
one of k + 1. For each length the most frequent units get their rank as a number, so a pair is
a cell of a square table, which is cut into tiles. Tiles with many pairs are counted by direct
address in dense arrays, the others as sorted lists of coordinates. Units beyond the ranked
ones, however many, go by their 64-bit names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.filters import name_filter, passes
from shoplens.llm.textbytes import LOWER, mix, row_slices, text_bytes, word_bounds, word_hashes
from shoplens.session import shared_dir

MOST_WORDS = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
RANKED = 1 << 16
TILE_BITS = 9
TILES_A_SIDE = RANKED >> TILE_BITS
DENSE_PAIRS = 1 << 15
DENSE_TILES = 32
HELD_PAIRS = 1 << 21

# Lower-cases A-Z and turns every sign that ends a piece into a line break.
_FOLDED = LOWER.copy()
_FOLDED[[*b".,;:!?\n\v\f\r"]] = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of the phrase that two overlapping units make."""
    return mix(left * _STEP + right)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all texts in a row: folded bytes, text offsets, name of each word within its language, and whether the next word continues its piece."""
    data, offsets = text_bytes(batch.column("text"))
    data = _FOLDED[data]
    hashes, firsts = word_hashes(data, offsets)
    names = mix(hashes ^ np.repeat(batch.column("lang_key").to_numpy().view(np.uint64), np.diff(firsts)))
    starts, _, _ = word_bounds(data, offsets)
    piece = np.cumsum(data == 10)[starts] if len(starts) else starts
    goes_on = np.append(piece[1:] == piece[:-1], False)[: len(names)]
    ends = firsts[1:][firsts[1:] > 0] - 1
    goes_on[ends] = False
    return data, offsets, names, goes_on


def _word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n, name) of every word; one row a language without a word counts all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            data, offsets, names, _ = _words(batch)
            starts, stops, firsts = word_bounds(data, offsets)
            names, first, counts = np.unique(names, return_index=True, return_counts=True)
            text = data.tobytes()
            words = [text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
            rows = np.searchsorted(firsts, first, side="right") - 1
            langs = batch.column("lang").take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([langs, pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(names.view(np.int64))], names=["lang", "word", "n", "name"])
            none = [None] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(none, pa.string()), pa.array(np.diff(firsts)), pa.array(none, pa.int64())], names=["lang", "word", "n", "name"])

    counted = docs.mapInArrow(run, "lang string, word string, n long, name long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.min("name").alias("name"))


class PairCounts:
    """Counts of pairs of ranked units: dense arrays for busy tiles, sorted coordinates for the others."""

    def __init__(self) -> None:
        self.dense: dict[int, np.ndarray] = {}
        self.sparse: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        tile = (left >> TILE_BITS) * TILES_A_SIDE + (right >> TILE_BITS)
        busy = np.bincount(tile, minlength=TILES_A_SIDE**2)
        for k in np.argsort(-busy)[:DENSE_TILES].tolist():
            if busy[k] >= DENSE_PAIRS and len(self.dense) < DENSE_TILES:
                self.dense.setdefault(k, np.zeros(1 << 2 * TILE_BITS, np.int64))
        low = (1 << TILE_BITS) - 1
        for k, counts in self.dense.items():
            if busy[k]:
                here = tile == k
                counts += np.bincount((left[here] & low) << TILE_BITS | right[here] & low, minlength=len(counts))
        rest = ~np.isin(tile, list(self.dense))
        cells, counts = np.unique(left[rest] * RANKED + right[rest], return_counts=True)
        self.sparse.append((cells, counts))
        self.held += len(cells)
        if self.held > HELD_PAIRS:
            self._merge()

    def _merge(self) -> None:
        cells, counts = (np.concatenate([part[k] for part in self.sparse]) for k in (0, 1))
        cells, at = np.unique(cells, return_inverse=True)
        self.sparse = [(cells, np.bincount(at, counts, len(cells)).astype(np.int64))]
        self.held = len(cells)

    def take(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pairs so far (left, right, count); the counts start anew."""
        for k, counts in self.dense.items():
            cells = np.flatnonzero(counts)
            first = (k // TILES_A_SIDE) << TILE_BITS, (k % TILES_A_SIDE) << TILE_BITS
            yield first[0] + (cells >> TILE_BITS), first[1] + (cells & (1 << TILE_BITS) - 1), counts[cells]
        if self.sparse:
            self._merge()
            cells, counts = self.sparse[0]
            yield cells // RANKED, cells % RANKED, counts
        self.__init__()


def _pair_counts(docs: DataFrame, units: DataFrame, length: int, least: int) -> DataFrame:
    """(name, left, right, n) of phrases with `length` words that occur `least` times, from `units` (name, n), the frequent phrases one word shorter."""
    spark = docs.sparkSession
    best = units.orderBy(F.desc("n"), "name").limit(RANKED).select("name").toPandas()["name"].to_numpy(np.int64).view(np.uint64)
    rank = np.argsort(best)
    known = best[rank]
    others = spark.sparkContext.broadcast(name_filter(units)) if units.count() > RANKED else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(left: np.ndarray, right: np.ndarray, n: np.ndarray, ranked: bool) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(n), 1 << 16):
                part = [pa.array(c[k : k + (1 << 16)]) for c in (left.view(np.int64), right.view(np.int64), n)]
                yield pa.RecordBatch.from_arrays([pa.array([ranked] * len(part[0])), *part], names=["ranked", "left", "right", "n"])

        pairs = PairCounts()
        for batch in row_slices(batches):
            _, _, names, goes_on = _words(batch)
            whole = np.ones(len(names), bool)
            for _ in range(length - 2):
                names, whole = _joined(names, np.append(names[1:], names[:1])), whole & goes_on & np.append(whole[1:], False)
            # A pair stands where a unit begins, and another one at the next word of its piece.
            at = np.flatnonzero(whole & goes_on & np.append(whole[1:], False)) if len(names) else np.empty(0, np.int64)
            place = np.minimum(np.searchsorted(known, names), len(known) - 1)
            ranked = known[place] == names
            both = ranked[at] & ranked[at + 1]
            pairs.add(rank[place[at[both]]], rank[place[at[both] + 1]])
            if pairs.held > HELD_PAIRS:
                for counted in pairs.take():
                    yield from rows(*counted, True)
            if others is not None:
                at = at[~both]
                at = at[passes(others.value, names[at])]
                at = at[passes(others.value, names[at + 1])]
                _, first, n = np.unique(_joined(names[at], names[at + 1]), return_index=True, return_counts=True)
                yield from rows(names[at[first]], names[at[first] + 1], n, False)
        for counted in pairs.take():
            yield from rows(*counted, True)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.column("ranked").to_numpy(zero_copy_only=False)
            left, right = (np.where(ranked, best[np.where(ranked, k, 0)], k.view(np.uint64)) for k in (batch.column(c).to_numpy() for c in ("left", "right")))
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in (_joined(left, right), left, right)), batch.column("n")], names=["name", "left", "right", "n"])

    # Pairs of ranked units travel as ranks, which pack better than names.
    counted = docs.mapInArrow(run, "ranked boolean, left long, right long, n long").groupBy("ranked", "left", "right").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= least).mapInArrow(name, "name long, left long, right long, n long").checkpoint()
    if others is not None:
        others.destroy()
    return found


def find_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST) -> DataFrame:
    """Frequent phrases of each language with the cut at which they hold together least.

    Rows of lang (null counts as `und`), phrase, a (its occurrences), l and r (those of the parts
    before and behind the cut), n (words of the language) and score, floor(1000 a n / (l r)). Texts
    are lower-cased (A-Z) and split into pieces at .,;:!? and line breaks; words are what spaces
    and tabs separate, and phrases lie within a piece. A phrase inside a longer one that occurs
    as often is left out. Null and empty texts hold nothing; repeated rows count each.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    counted = _word_counts(docs).where(F.col("word").isNull() | (F.col("n") >= least)).checkpoint()
    totals = counted.where("word is null").select("lang", F.col("n").alias("words"))
    # `heads` and `tails` hold the occurrences of the first and of the last 1, 2, ... words.
    units = counted.where("word is not null").select("name", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", F.array("n").alias("heads"), F.array("n").alias("tails"))
    found = None
    for length in range(2, most_words + 1):
        pairs = _pair_counts(docs, units.select("name", "n"), length, least)
        if pairs.isEmpty():
            break
        left = units.select(F.col("name").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
        right = units.select(F.col("name").alias("right"), "last", "tails")
        if found is not None:
            within = pairs.select(F.explode(F.array("left", "right")).alias("name"), "n").distinct()
            found = found.join(within, ["name", "n"], "left_anti")
        units = pairs.join(left, "left").join(right, "right").select(
            "name", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n", F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")
        ).checkpoint()
        found = units if found is None else found.unionByName(units)
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, phrase string, a long, l long, r long, n long, score long")
    number = "decimal(19,0)"
    cuts = f"""array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', (cast(1000 * n as {number}) * cast(words as {number})) div (cast(heads[k - 1] as {number}) * cast(tails[size(heads) - k - 1] as {number})),
        'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))"""
    scored = found.join(totals, "lang").withColumn("cut", F.expr(cuts))
    return scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")


def best_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The first phrases of each language by score, then by occurrences, then in byte order, with their rank from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return best_phrases(find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet")))
