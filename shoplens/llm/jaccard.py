"""Exact Jaccard join on word shingles, down to groups of linked texts.

Texts with equal sets are one class. Two sets that reach the threshold share a token among
the first few of each, in an order that puts common tokens last, so classes meet in the index
lists of those tokens. Lists with the same first set, their head, are read as one: near copies
share many tokens, but meet once. Two relations between sets save most comparisons:

* within a list, sets whose sizes or sketches can't reach the threshold are skipped;
* each set is first compared with the head. Sets that are highly similar to it share its
  group, so a set's answers follow from those already computed for that group, and only lists
  that still join different groups are read again: first for the closest set of another group
  to each set, and at last for all that the groups found by then leave open.

Lists of any length are cut into blocks, and pairs of blocks are compared apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.links import components
from shoplens.llm.textbytes import mix, row_slices, text_bytes, word_hashes
from shoplens.session import shared_dir

WORDS = 4
PERCENT = 85
COMMON_TOKENS = 1 << 18
BLOCK_SETS = 4000
PAIRS_AT_ONCE = 1 << 17
BROADCAST_ROWS = 2_000_000
SKETCHED_ROWS = 1000
_LEAST_SKETCH = 16
SKETCH_WORDS_AT_ONCE = 1 << 21
_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeated ones included, and the text it belongs to."""
    h, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(h) - words + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(words):
        hashes += h[k : k + n] * _FACTORS[k]
    full = np.arange(n) + words <= firsts[rows[:n] + 1]
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = [(h[firsts[row] : firsts[row + 1]] * _FACTORS[: counts[row]]).sum() + np.uint64(counts[row]) for row in short]
    return mix(np.concatenate([hashes[full], np.array(whole, np.uint64)])), np.concatenate([rows[:n][full], short])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's set starts (one more at the end).

    A text with fewer words than a shingle has one shingle of all its words; one without
    words has none. Hashes ascend within a set, those in `common` (sorted) after all others.
    """
    hashes, owners = _shingles(data, offsets, words)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    late = np.zeros(len(hashes), bool) if common is None or not len(common) else common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    place = owners * 2 + late
    order = np.argsort(place.astype(np.uint16) if 2 * len(offsets) < 1 << 16 else place, kind="stable")
    hashes, owners = hashes[order], owners[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])])[: len(hashes)]
    return hashes[new], np.searchsorted(owners[new], np.arange(len(offsets)))


def _common_tokens(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles that most texts share, at most 262,144. They only decide the order of tokens, never a result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            hashes, counts = np.unique(_shingles(*text_bytes(batch.column("text")), words)[0], return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], names=["token", "n"])

    found = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = found.where("n > 10").orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _sketches(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, whether the number of hashes in each of its slots is odd, as 64-bit words, and where each sketch starts.

    A set has at least as many slots as hashes, in a power of two, so that long texts are told
    apart as well as short ones. Slots of two sketches that differ bound the difference of the sets.
    """
    sizes = np.diff(starts)
    words = np.maximum(_LEAST_SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64))
    firsts = np.concatenate([[0], np.cumsum(words)])
    slots = (hashes >> np.uint64(30)).astype(np.int64) & np.repeat(words * 64 - 1, sizes)
    odd = np.bincount(np.repeat(firsts[:-1] * 64, sizes) + slots, minlength=firsts[-1] * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8"), firsts


def _folded(words: np.ndarray, firsts: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
    """Sketches of the given rows, brought to a common number of words."""
    out = words[firsts[rows][:, None] + np.arange(width)]
    lengths = firsts[rows + 1] - firsts[rows]
    for place in range(width, int(lengths.max(initial=0)), width):
        longer = np.flatnonzero(lengths > place)
        out[longer] ^= words[(firsts[rows[longer]] + place)[:, None] + np.arange(width)]
    return out


def _slots_apart(words: np.ndarray, firsts: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many slots the sketches of each pair of rows differ."""
    widths = np.minimum(firsts[one + 1] - firsts[one], firsts[other + 1] - firsts[other])
    apart = np.zeros(len(one), np.int64)
    for width in np.unique(widths):
        pairs = np.flatnonzero(widths == width)
        for part in np.array_split(pairs, len(pairs) * width // SKETCH_WORDS_AT_ONCE + 1):
            apart[part] = np.bitwise_count((_folded(words, firsts, one[part], width) ^ _folded(words, firsts, other[part], width)).view(np.uint64)).sum(axis=1, dtype=np.int64)
    return apart


def _describe(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """For each text its set's id, size, sketch and the tokens that any similar set shares one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, rows=SKETCHED_ROWS):
            hashes, starts = shingle_sets(*text_bytes(batch.column("text")), words, common)
            sizes = np.diff(starts)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
            ids = mix(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64))
            sketches, firsts = _sketches(hashes, starts)
            first = np.arange(len(hashes)) - starts[rows] < (sizes - -(-percent * sizes // 100) + 1)[rows]
            lists = np.concatenate([[0], np.cumsum(np.bincount(rows[first], minlength=len(sizes)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(ids.view(np.int64)),
                    pa.array(sizes.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(sketches)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[first].view(np.int64))),
                ],
                names=["doc_id", "set_id", "n_shingles", "sketch", "tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, n_shingles long, sketch array<long>, tokens array<long>")


def _if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow table only if it is known to be small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of the sets a and b allow the threshold."""
    width = F.least(F.size("a_sketch"), F.size("b_sketch"))
    slots = lambda sketch, at: F.transform(F.sequence(at, F.size(sketch), width), lambda place: F.get(sketch, place - 1))
    fold = lambda sketch: F.when(F.size(sketch) == width, F.col(sketch)).otherwise(
        F.transform(F.sequence(F.lit(1), width), lambda at: F.aggregate(slots(sketch, at), F.lit(0).cast("long"), lambda total, word: total.bitwiseXOR(word)))
    )
    differ = F.aggregate(F.zip_with(fold("a_sketch"), fold("b_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    both = F.col("a_n") + F.col("b_n")
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & ((both - differ) * 100 >= (both + differ) * percent)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that reach the threshold, by their whole sets.

    Texts travel instead of their sets: they compress, hashes don't.
    """
    wanted = pairs.selectExpr("a as set_id").union(pairs.selectExpr("b as set_id")).distinct()
    wanted = sets.select("doc_id", "set_id").join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    texts = docs.select("doc_id", "text").join(_if_small(wanted), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "one"):
            (one, ones), (other, others) = (shingle_sets(*text_bytes(batch.column(name)), words) for name in ("one", "other"))
            keep = []
            for k in range(batch.num_rows):
                a, b = one[ones[k] : ones[k + 1]], other[others[k] : others[k + 1]]
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, other = texts.selectExpr("set_id as a", "text as one"), texts.selectExpr("set_id as b", "text as other")
    return pairs.select("a", "b").join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _comparable(lists: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs in the same list whose sizes allow the threshold, a bounded number at a time.

    Rows are sorted by list and size. Rows of a list's largest group aren't compared with each other.
    """
    order = np.lexsort((groups, lists))
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(lists[order]) != 0) | (groups[order][1:] != groups[order][:-1])]))
    lengths = np.diff(np.append(starts, len(order)))
    by_length = np.lexsort((lengths, lists[order[starts]]))
    last = np.searchsorted(lists[order[starts]][by_length], np.arange(lists[-1] + 1), side="right") - 1
    largest = groups[order[starts[by_length[last]]]]
    minor = np.flatnonzero(groups != largest[lists])
    place = (lists << 40) + sizes
    low = np.searchsorted(place, (lists[minor] << 40) - (-percent * sizes[minor] // 100))
    n = np.searchsorted(place, (lists[minor] << 40) + 100 * sizes[minor] // percent, side="right") - low
    ends = np.cumsum(n)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE)) if len(ends) else []
    for part in np.split(np.arange(len(minor)), cuts):
        inner = np.arange(n[part].sum()) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        yield np.repeat(minor[part], n[part]), np.repeat(low[part], n[part]) + inner


def _across_groups(lists: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of sets in different groups that may reach the threshold, from index lists cut into pairs of blocks.

    `lists` has head, n_blocks, set_id, n_shingles, sketch and component. With `closest`, each
    set gives one pair at most in each of its blocks, the one with the most similar sketch.
    """
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    blocks = lists.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    keys = ["head", "low", "high"]
    dealt = blocks.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "n_blocks")
    dealt = dealt.repartition(*keys).sortWithinPartitions(*keys, "n_shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            columns = [rows[name].to_numpy() for name in keys]
            lists = np.concatenate([[0], np.cumsum(np.any([c[1:] != c[:-1] for c in columns], axis=0))])
            ids, sizes, groups, own = (rows[name].to_numpy() for name in ("set_id", "n_shingles", "component", "block"))
            words = rows["sketch"].combine_chunks()
            firsts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
            words = words.flatten().to_numpy()
            apart = columns[1] != columns[2]
            for one, other in _comparable(lists, sizes, groups, percent):
                keep = (groups[one] != groups[other]) & ~(apart[one] & (own[one] == own[other]))
                one, other = one[keep], other[keep]
                differ = _slots_apart(words, firsts, one, other)
                both = sizes[one] + sizes[other]
                keep = np.flatnonzero((both - differ) * 100 >= (both + differ) * percent)
                if closest:
                    keep = keep[np.argsort(differ[keep] / both[keep], kind="stable")]
                    keep = keep[np.unique(one[keep], return_index=True)[1]]
                a, b = ids[one[keep]], ids[other[keep]]
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = np.all([held[name].to_numpy() == held[name][-1].as_py() for name in keys], axis=0)
            done = int(last.argmax())
            if done:
                yield from out(held.slice(0, done))
                held = held.slice(done)
        if held is not None:
            yield from out(held)

    return dealt.mapInArrow(run, "a long, b long").distinct()


def jaccard_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the smallest doc_id reachable by links.

    Two texts link when 100 * shared >= percent * union over their sets of shingles of
    `words` words (A-Z lower-cased, cut at ASCII white space). Texts without words link with
    nothing. Every row is answered; rows need an id, and equal texts may share one.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = _describe(docs, words, percent, _common_tokens(docs, words)).checkpoint()
    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")).checkpoint()
    copies = sets.select("doc_id", "set_id").join(_if_small(classes.where("n_rows > 1").selectExpr("set_id", "doc_id as first_id")), "set_id").where("doc_id <> first_id").select("doc_id", "set_id").checkpoint()
    one_each = sets.join(_if_small(copies), ["doc_id", "set_id"], "anti")
    entries = one_each.select("set_id", F.explode("tokens").alias("token"))
    lists = entries.groupBy("token").agg(F.count("*").alias("length"), F.min("set_id").alias("head")).where("length > 1").select("token", "head").checkpoint()
    members = entries.join(_if_small(lists), "token").select("head", "set_id").distinct().checkpoint()

    facts = one_each.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    side = lambda name: facts.selectExpr(f"set_id as {name}", f"n_shingles as {name}_n", f"sketch as {name}_sketch")
    stars = members.where("set_id <> head").selectExpr("head as a", "set_id as b")
    stars = stars.join(side("a"), "a").join(side("b"), "b").where(_may_link(percent)).select("a", "b").checkpoint()
    links = _verified(stars, sets, docs, words, percent).checkpoint()
    compared = stars
    for closest in (True, False):
        groups = components(links).withColumnRenamed("node", "set_id")
        grouped = members.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        blocks = F.ceil(F.count("*") / BLOCK_SETS).cast("int")
        still_open = grouped.groupBy("head").agg(F.min("component").alias("one"), F.max("component").alias("other"), blocks.alias("n_blocks")).where("one <> other").select("head", "n_blocks")
        across = _across_groups(grouped.join(still_open, "head").join(facts, "set_id"), percent, closest)
        across = across.join(compared.selectExpr("least(a, b) as a", "greatest(a, b) as b"), ["a", "b"], "left_anti").checkpoint()
        compared = compared.union(across)
        links = links.unionByName(_verified(across, sets, docs, words, percent)).checkpoint()

    groups = components(links).withColumnRenamed("node", "set_id")
    named = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    firsts = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("n_rows").alias("rows")).where("rows > 1")
    of_set = named.join(firsts, "component").select("set_id", "component_id").checkpoint()
    answered = sets.select("doc_id", "set_id", "n_shingles").join(_if_small(of_set), "set_id", "left")
    return answered.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by shared four-word shingles, for every document."""
    return jaccard_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
