"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of codewords form a grid of
cells, and every vector lies in the cell of its nearest codewords. A vector visits the cells
in the order of how far it would have to move to reach them and stops beyond the distance
that the cosine threshold allows. Because that distance is a lower bound, the target recall
is 1: every pair above the threshold is met, then verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.links import components
from shoplens.session import shared_dir

MIN_COSINE = 0.98
TRAINING_VECTORS = 5_000
BLOCK_VECTORS = 2_000
BROADCAST_CELLS = 1_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def codebook(vectors: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Distinct codewords for the rows of a bounded sample, by k-means from evenly spread rows."""
    words = np.unique(vectors, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(size, len(words))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(vectors, words).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, vectors)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return np.unique(words, axis=0)


def _distances(vectors: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all codewords."""
    return np.maximum(0, (vectors * vectors).sum(axis=1)[:, None] - 2 * vectors @ words.T + (words * words).sum(axis=1))


def _detours(vectors: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest codeword, and the least squared distance to a point that has another codeword nearest."""
    distances = _distances(vectors, words)
    nearest = distances.argmin(axis=1)
    between = np.sqrt(_distances(words, words))[nearest]
    between[np.arange(len(nearest)), nearest] = 1
    beyond = (distances - distances.min(axis=1, keepdims=True)) / (2 * np.maximum(between, 1e-12))
    return nearest, np.maximum(0, beyond - 1e-9) ** 2


def visits(vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cell of each unit vector, and (row, cell) of all cells that may hold a vector above the threshold, nearest first."""
    half = codebooks[0].shape[1]
    own_a, far_a = _detours(vectors[:, :half], codebooks[0])
    own_b, far_b = _detours(vectors[:, half:], codebooks[1])
    radius = 2 - 2 * min_cosine + 1e-9
    rows_a, words_a = np.nonzero(far_a <= radius)
    rows, cells, costs = [], [], []
    for word in range(len(codebooks[1])):
        total = far_a[rows_a, words_a] + far_b[rows_a, word]
        hit = total <= radius
        rows.append(rows_a[hit])
        cells.append(words_a[hit] * len(codebooks[1]) + word)
        costs.append(total[hit])
    rows, cells, costs = (np.concatenate(x) for x in (rows, cells, costs))
    order = np.lexsort((costs, rows))
    return own_a * len(codebooks[1]) + own_b, rows[order], cells[order]


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b), each with the smallest node it is linked to through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[: len(a)], at[len(a) :]
    roots = np.arange(len(nodes))
    while True:
        least = np.minimum(roots[one], roots[other])
        new = roots.copy()
        np.minimum.at(new, roots[one], least)
        np.minimum.at(new, roots[other], least)
        new = new[new]
        if (new == roots).all():
            return nodes, nodes[roots]
        roots = new


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, codewords: int | None = None) -> DataFrame:
    """Add n_links, component_id and kept to rows of vec_id, embedding and label.

    Vectors with equal labels link when their cosine is at least `min_cosine`. n_links counts
    the other rows linked directly, component_id is the smallest vec_id reachable by links, and
    kept marks the row that stands for its component. Null, empty or zero vectors, vectors
    with null or non-finite components and rows without a label link with nothing. Equal
    vectors are compared once. The codebooks are fitted on at most 5,000 vectors.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.withColumn("class", F.when(F.col("label").isNotNull() & sound, F.xxhash64("label", "embedding")))
    keys = vectors.select("vec_id", "class").checkpoint()
    classes = keys.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")).checkpoint()
    distinct = vectors.join(classes, ["class", "vec_id"]).dropDuplicates(["class"]).select("vec_id", "n", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector")).checkpoint()

    widths = distinct.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count")).first()
    if widths is None:
        return keys.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width, total = widths
    sample = distinct.where(F.size("vector") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("vector").toPandas()["vector"]
    sample = _unit(np.stack(sample.to_list()))
    size = codewords or int(np.clip((total / 200) ** 0.5, 2, 128))
    books = codebook(sample[:, : width // 2], size), codebook(sample[:, width // 2 :], size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                lengths = batch.column("vector").value_lengths().to_numpy()
                fits = lengths == width
                cells = np.where(fits, 0, -1 - lengths).astype(np.int64)
                rows, seen = np.flatnonzero(~fits), cells[~fits]
                if fits.any() and width > 1:
                    own, more, other = visits(_unit(batch.column("vector").filter(pa.array(fits)).flatten().to_numpy().reshape(-1, width)), books, min_cosine)
                    cells[fits] = own
                    rows, seen = np.concatenate([rows, np.flatnonzero(fits)[more]]), np.concatenate([seen, other])
                elif fits.any():
                    rows, seen = np.arange(len(fits)), cells
                order = np.argsort(rows, kind="stable")
                counts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(fits)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.ListArray.from_arrays(pa.array(counts), pa.array(seen[order]))], names=[*batch.schema.names, "cell", "visited"])

    placed = distinct.mapInArrow(place, "vec_id long, n long, label string, vector array<double>, cell long, visited array<long>").checkpoint()
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).checkpoint()
    blocks = F.broadcast(blocks) if blocks.count() <= BROADCAST_CELLS else blocks
    members = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    callers = placed.withColumn("cell", F.explode("visited")).join(blocks, ["label", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    fields = ["label", "cell", "block", "caller", "vec_id", "n", "vector"]
    dealt = members.withColumn("caller", F.lit(False)).select(*fields).unionByName(callers.withColumn("caller", F.lit(True)).select(*fields))
    dealt = dealt.repartition("label", "cell", "block").sortWithinPartitions("label", "cell", "block", "caller")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                keys = list(zip(*(batch.column(name).to_pylist() for name in fields[:4]), strict=True))
                cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
                found = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if keys[a][:3] != key:
                        key, held = keys[a][:3], []
                    part = batch.slice(a, b - a)
                    ids, n = part.column("vec_id").to_numpy(), part.column("n").to_numpy()
                    units = _unit(part.column("vector").flatten().to_numpy().reshape(b - a, -1))
                    if not keys[a][3]:
                        held.append((ids, n, units))
                        continue
                    for own, own_n, own_units in held:
                        callers, members = np.nonzero(units @ own_units.T >= min_cosine)
                        once = ids[callers] > own[members]
                        callers, members = callers[once], members[once]
                        found.append((ids[callers], own[members], own_n[members], n[callers]))
                if found and len(a := np.concatenate([x[0] for x in found])):
                    b, n_b, n_a = (np.concatenate([x[k] for x in found]) for k in (1, 2, 3))
                    nodes, roots = _roots(a, b)
                    links = np.bincount(np.searchsorted(nodes, np.concatenate([a, b])), np.concatenate([n_b, n_a]), len(nodes)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(links)], names=["a", "b", "n_links"])

    found = dealt.mapInArrow(compare, "a long, b long, n_links long").checkpoint()
    direct = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n_links").alias("others"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    answers = classes.join(direct, "vec_id", "left").join(groups, "vec_id", "left")
    answers = answers.where("n > 1 or component is not null").select("class", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    joined = keys.join(answers, "class", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
