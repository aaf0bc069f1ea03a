"""Score texts with a probabilistic suffix tree over words.

Contexts are the last words before a word, up to the tree's depth: a context is kept if its
next words diverge enough from what the context one shorter predicts. A word's probability comes from the longest
kept context, smoothed with all shorter ones down to the plain word counts.

Contexts and words behind them are named by hashes and stay distributed. The log-probability
of a text is a sum with one term for each run of words in it that the tree knows, so texts
only fetch and add up terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.filters import filter_bits, filter_of, name_filter, passes
from shoplens.llm.textbytes import SLICE_BYTES, by_bucket, mix, row_slices, text_bytes, word_hashes
from shoplens.session import run_dir

COUNTED_SHARE = 1e-5
LEAST_CONTEXT, LEAST_RUN = 8, 2
MIN_GAIN = 2.0
# Copies of whole texts would make contexts as long as the texts; each length is a pass over all of them.
MOST_CONTEXT = 6
# Runs of up to one token more are counted length by length.
COUNTED_ALONE = 3
BUCKET_BYTES = 24 << 20
# What texts ask for takes several times their own room, so large tables are scored in turns.
TURN_BYTES, MOST_TURNS = 64 << 20, 4
_DISCOUNT = 0.5
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of a frame made inside as soon as it has run once; what is used again must be a checkpoint."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _kept(found: DataFrame, folder: str) -> DataFrame:
    """Write a frame to a new folder and read it from there."""
    found.write.parquet(folder)
    return found.sparkSession.read.schema(found.schema).parquet(folder)


def _drop(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Vocabulary(NamedTuple):
    """Frequent words (sorted hashes) with exact counts, and the number of tokens and of distinct ones."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    keys, counts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _word_counts(training: DataFrame, buckets: int) -> DataFrame:
    """Count of every word of the training texts, packed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            words, counts = np.unique(word_hashes(*text_bytes(batch.column("text")))[0], return_counts=True)
            rows = [(bucket, words[part].tobytes(), counts[part].astype("<i8").tobytes()) for bucket, part in by_bucket(words, buckets)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))], names=["bucket", "words", "counts"])

    def total(table: pa.Table) -> pa.Table:
        words, counts = _merge([(np.frombuffer(a, "<u8"), np.frombuffer(b, "<i8")) for a, b in zip(table["words"].to_pylist(), table["counts"].to_pylist(), strict=True)])
        sizes = {"total": [int(counts.sum())], "distinct": [len(words)]}
        return pa.table({"bucket": table["bucket"][:1], "words": [words.tobytes()], "counts": [counts.tobytes()], **sizes})

    counted = training.select("text").mapInArrow(count, "bucket int, words binary, counts binary")
    return counted.groupBy("bucket").applyInArrow(total, "bucket int, words binary, counts binary, total long, distinct long")


def _vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """What all tasks need of the word counts; at most 1 / COUNTED_SHARE words."""
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    least = max(2.0, COUNTED_SHARE * total)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, n in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                words, n = np.frombuffer(words, "<i8"), np.frombuffer(n, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(words[n >= least]), pa.array(n[n >= least])], names=["word", "n"])

    found = counts.select("words", "counts").mapInArrow(often, "word long, n long").toPandas()
    words, n = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], total + n_texts, distinct + (n_texts > 0))


def _grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal names together, and where each name starts in it."""
    # Plain values sort many times faster than positions by value, so positions ride in the low bits.
    low = np.uint64((1 << len(names).bit_length()) - 1)
    packed = (names & ~low) | np.arange(len(names), dtype=np.uint64)
    packed.sort()
    order = (packed & low).astype(np.int64)
    found = names[order]
    if (found[1:] < found[:-1]).any():  # names that differ in the low bits alone
        order = order[np.argsort(found, kind="stable")]
        found = names[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(1, len(found)), bool), found[1:] != found[:-1]]))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted values stand in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts in a row, each between a start and an end: token hash, text, and the number of tokens before it in its text."""
    hashes, firsts = word_hashes(*text_bytes(batch.column("text")))
    sizes = np.diff(firsts) + 2
    stops = np.cumsum(sizes)
    tokens = np.zeros(sizes.sum(), np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[stops - sizes] = inner[stops - 1] = False
    tokens[inner] = hashes
    tokens[stops - sizes], tokens[stops - 1] = _START, _END
    texts = np.repeat(np.arange(len(sizes)), sizes)
    return tokens, texts, np.arange(len(tokens)) - (stops - sizes)[texts]


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Name of the run that has this context (all but its last token) and this suffix (all but its first)."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + suffix)


def _longer(runs: np.ndarray) -> np.ndarray:
    """Names of the runs one token longer than the given ones, by the token that they end at."""
    return _joined(np.concatenate([runs[:1], runs[:-1]]), runs)


def _run_counts(training: DataFrame, known: int, longest: int, contexts: Broadcast, shorter: Broadcast, buckets: int) -> DataFrame:
    """How often each run of `known` + 1 to `longest` tokens occurs, with its context (all but the last token) and its suffix (all but the first).

    A run counts only if all its parts of `known` tokens may do: `shorter` has those that
    occur often enough for a run, `contexts` those that do for a context.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            tokens, _, before = _tokens(batch)
            suffixes = tokens
            for _ in range(known - 1):
                suffixes = _longer(suffixes)
            in_context, rows = passes(contexts.value, suffixes), []
            at = np.flatnonzero((before >= known) & passes(shorter.value, suffixes))
            for length in range(known + 1, longest + 1):
                at = at[before[at] >= length - 1]
                at = at[in_context[at - (length - known)]]
                runs = _longer(suffixes)
                order, starts = _grouped(runs[at])
                first, counts = at[order[starts]], np.diff(starts, append=len(order))
                order, _ = _grouped(suffixes[first - 1])  # equal contexts in a row take little room
                first = first[order]
                columns = (suffixes[first - 1], suffixes[first], counts[order].astype("<u4"))
                rows += [(bucket, length, *(column[part].tobytes() for column in columns)) for bucket, part in by_bucket(runs[first], buckets)]
                suffixes = runs
            kinds = {"bucket": pa.int32(), "length": pa.int32(), "context": pa.binary(), "suffix": pa.binary(), "n": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))

    def total(table: pa.Table) -> pa.Table:
        # Context and suffix tell a run; its name is made again here, to send less.
        context, suffix, n = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("context", "<u8"), ("suffix", "<u8"), ("n", "<u4")))
        names = _joined(context, suffix)
        order, starts = _grouped(names)
        counts = np.add.reduceat(n[order].astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)
        kept = counts >= LEAST_RUN
        first = order[starts[kept]]
        length = np.full(len(first), table["length"][0].as_py(), np.int32)
        return pa.table({"length": length, "name": names[first].view(np.int64), "context": context[first].view(np.int64), "suffix": suffix[first].view(np.int64), "n": counts[kept]})

    counted = training.select("text").mapInArrow(run, "bucket int, length int, context binary, suffix binary, n binary")
    return counted.groupBy("length", "bucket").applyInArrow(total, "length int, name long, context long, suffix long, n long")


def _single_words(counts: DataFrame, n_texts: int, room: int) -> DataFrame:
    """The runs of one token: name, count and log-probability."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, n in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, "<i8")), pa.array(np.frombuffer(n, "<i8"))], names=["name", "n"])

    marks = counts.sparkSession.createDataFrame([(int(mark.view(np.int64)), n_texts) for mark in (_START, _END)], "name long, n long")
    runs = counts.select("words", "counts").mapInArrow(unpack, "name long, n long").unionByName(marks)
    return runs.where(F.col("n") >= LEAST_RUN).withColumn("log_p", F.log((F.col("n") + 1) / room))


def _grow_tree(training: DataFrame, words: DataFrame, depth: int, buckets: int, bits: int, folder: str) -> tuple[DataFrame | None, DataFrame | None, int]:
    """The terms (name, n, term) of all runs that the tree knows, the names of its contexts, and the length of the longest run.

    A run in a kept context adds what it gains over its suffix; a kept context adds, for
    the token behind it, the share that is left to shorter contexts. Runs that gain take that
    share back. What is found is written below `folder`.
    """
    context, level, terms, names, longest = training.sparkSession.sparkContext, words, None, None, 1
    counted, filters = None, []
    of_context = Window.partitionBy("context")
    for length in range(1, depth + 1):
        contexts = level.where(F.col("n") >= LEAST_CONTEXT).select("name", F.col("n").alias("total"))
        if length <= COUNTED_ALONE:
            # Few runs go on beyond these lengths, so one pass over the texts counts all longer ones.
            filters = [context.broadcast(name_filter(known, bits)) for known in (contexts, level)]
            counted = _run_counts(training, length, length + 1 if length < COUNTED_ALONE else depth + 1, *filters, buckets)
            if length == COUNTED_ALONE:
                counted = _kept(counted, f"{folder}/counted")
        runs = counted.where(F.col("length") == length + 1).drop("length")
        runs = runs.join(level.select(F.col("name").alias("suffix"), F.col("log_p").alias("shorter")), "suffix").drop("suffix")
        runs = runs.join(contexts.withColumnRenamed("name", "context"), "context").select(
            "*", F.sum("n").over(of_context).alias("seen"), F.count("*").over(of_context).alias("kinds"), (F.min("name").over(of_context) == F.col("name")).alias("first"),
            F.sum(F.col("n") * (F.log(F.col("n") - _DISCOUNT) - F.col("shorter"))).over(of_context).alias("own"),
        ).withColumn("rest", 1 - (F.col("seen") - _DISCOUNT * F.col("kinds")) / F.col("total"))
        gain = F.col("own") - F.col("seen") * F.log("total") + (F.col("total") - F.col("seen")) * F.log("rest")
        diverges = gain > MIN_GAIN * F.col("kinds")
        own = F.when(diverges, F.log((F.col("n") - _DISCOUNT) / F.col("total") + F.col("rest") * F.exp("shorter")))
        # The first run of a kept context carries the context's own term.
        kept = F.when(diverges & F.col("first"), F.struct(F.col("context").alias("name"), F.col("total").alias("n"), F.log("rest").alias("term")))
        level = runs.select("name", "n", F.coalesce(own, "shorter").alias("log_p"), (own - F.col("shorter") - F.log("rest")).alias("term"), kept.alias("kept"))
        level = _kept(level, f"{folder}/runs-{length + 1}")
        while filters:
            filters.pop().destroy()
        if level.isEmpty():
            break
        kept = level.where("kept is not null").select("kept.*")
        if kept.isEmpty():
            continue  # longer contexts may still diverge
        longest = length + 1
        found = level.where("term is not null").select("name", "n", "term").unionByName(kept)
        terms = found if terms is None else terms.unionByName(found)
        names = kept.select("name") if names is None else names.unionByName(kept.select("name"))
    return terms, names, longest


def _packed(terms: DataFrame, buckets: int) -> DataFrame:
    """Terms by bucket, as texts ask for them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, values = batch.column("name").to_numpy().view(np.uint64), batch.column("term").to_numpy()
            rows = [(bucket, names[part].tobytes(), values[part].tobytes()) for bucket, part in by_bucket(names, buckets)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2))], names=["bucket", "words", "terms"])

    return terms.select("name", "term").mapInArrow(pack, "bucket int, words binary, terms binary")


_ASKED = "bucket int, origin int, words binary, counts binary, terms binary, runs boolean, rows binary, facts binary"
_ANSWERED = "origin int, rows binary, sums binary, known binary, facts binary"
_FACTS = np.dtype([("doc_id", "<i8"), ("null_id", "?"), ("n_tokens", "<i8"), ("n_known", "<i8"), ("base", "<f8"), ("gain", "<f8")])


def score_texts(docs: DataFrame, training: DataFrame, depth: int = MOST_CONTEXT) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`, learnt from `training`.

    Tokens are words (A-Z lower-cased, cut at ASCII white space) and one end for each text; a
    null text is empty. base_score is the log10 probability by add-one word counts, score
    that by the tree, whose contexts have up to `depth` words. n_known counts tokens that the training texts have. Repeated rows are
    scored each; without training texts nothing is known and both scores are 0.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "text-scores")
    size, _ = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // 2, -(-(size or 0) // BUCKET_BYTES), 1)
    n_texts = training.count()
    with _brief_shuffles(spark):
        counts = _word_counts(training, buckets).checkpoint()
    vocabulary = _vocabulary(counts, n_texts)
    room = vocabulary.total + vocabulary.distinct + 1
    bits = filter_bits((size or 0) // 16)
    with _brief_shuffles(spark):
        words = _kept(_single_words(counts, n_texts, room), f"{folder}/tree/runs-1")
        terms, contexts, longest = _grow_tree(training, words, depth, buckets, bits, f"{folder}/tree")
    often, often_terms, often_bits, rare, kept = np.empty(0, np.uint64), np.empty(0), None, None, None
    if terms is not None:
        frequent = F.col("n") >= COUNTED_SHARE * vocabulary.total
        found = terms.where(frequent).select("name", "term").toPandas()
        often, at = np.unique(found["name"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        often_terms = np.bincount(at, found["term"].to_numpy(np.float64), len(often))
        often_bits = filter_of(often)
        terms = terms.where(~frequent)
        rare, kept = (spark.sparkContext.broadcast(name_filter(names, bits)) for names in (terms, contexts))
        terms = _kept(_packed(terms, buckets), f"{folder}/terms")
    _drop(spark, f"{folder}/tree")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, row = TaskContext.get().partitionId(), 0
        for batch in row_slices(batches, limit=SLICE_BYTES // 2):
            tokens, texts, before = _tokens(batch)
            n = batch.num_rows
            inner = before > 0
            inner[np.cumsum(np.bincount(texts, minlength=n)) - 1] = False
            hashes, owners = tokens[inner], texts[inner]
            at, known = _find(vocabulary.words, hashes)
            logs = np.log10(np.concatenate([vocabulary.counts, [0]])[np.where(known, at, -1)] + 1.0)
            facts = np.zeros(n, _FACTS)
            facts["doc_id"] = batch.column("doc_id").fill_null(0).to_numpy()
            facts["null_id"] = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            facts["n_tokens"] = np.bincount(texts, minlength=n) - 1
            facts["n_known"] = np.bincount(owners, known, n) + (n_texts > 0)
            facts["base"] = np.bincount(owners, logs, n) + np.log10(n_texts + 1.0) - facts["n_tokens"] * np.log10(room)
            rows = []

            def send(names: np.ndarray, owner: np.ndarray, runs: bool) -> None:
                # Owners ascend: each is sent once a bucket, with its number of names.
                for bucket, part in by_bucket(names, buckets):
                    firsts = np.flatnonzero(np.diff(owner[part], prepend=-1))
                    told = np.stack([row + owner[part[firsts]], np.diff(firsts, append=len(part))]).astype("<u4")
                    rows.append((bucket, names[part].tobytes(), runs, told.tobytes(), b""))

            send(hashes[~known], owners[~known], False)
            names, before_it, wanted = tokens, np.zeros(len(tokens), bool), []
            for length in range(1, longest + 1 if rare else 1):
                names = _longer(names) if length > 1 else names
                # Only contexts of the tree, and runs in them, have terms.
                context = passes(kept.value, names)
                asked = np.flatnonzero((before >= length - 1) & (context | before_it))
                before_it = np.concatenate([[False], context[:-1]])
                own = names[asked]
                maybe = np.flatnonzero(passes(often_bits, own))
                at, here = _find(often, own[maybe])
                facts["gain"] += np.bincount(texts[asked[maybe[here]]], often_terms[at[here]], n)
                others = passes(rare.value, own)
                others[maybe[here]] = False
                wanted.append((asked[others], own[others]))
            if wanted:
                at, runs = (np.concatenate(part) for part in zip(*wanted, strict=True))
                order = np.argsort(texts[at], kind="stable")
                send(runs[order], texts[at[order]], True)
            rows.append((-1 - origin % buckets, b"", False, np.arange(row, row + n).astype("<u4").tobytes(), facts.tobytes()))
            row += n
            bucket, words, runs, owner, told = zip(*rows, strict=True)
            none = pa.array([b""] * len(rows), pa.binary())
            columns = [pa.array(bucket, pa.int32()), pa.array([origin] * len(rows), pa.int32()), pa.array(words, pa.binary()), none, none, pa.array(runs), pa.array(owner, pa.binary()), pa.array(told, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "origin", "words", "counts", "terms", "runs", "rows", "facts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        joined = lambda name, kind, of: np.frombuffer(b"".join(row[name] for row in asked if row[of]), kind)
        words, n = joined("words", "<u8", "counts"), joined("counts", "<i8", "counts")
        runs = joined("words", "<u8", "terms")
        order, starts = _grouped(runs)
        values = np.add.reduceat(joined("terms", "<f8", "terms")[order], starts) if len(starts) else np.empty(0)
        runs = runs[order[starts]]
        out: dict[str, list] = {"origin": [], "rows": [], "sums": [], "known": [], "facts": []}
        for row in asked:
            if row["counts"] or row["terms"]:
                continue
            rows, sums, known = row["rows"], b"", b""
            if not row["facts"]:
                at, seen = _find(runs if row["runs"] else words, np.frombuffer(row["words"], "<u8"))
                used, sizes = np.frombuffer(rows, "<u4").reshape(2, -1)
                own = np.repeat(np.arange(len(used)), sizes)
                found = np.zeros((2, len(at)))
                found[int(row["runs"]), seen] = values[at[seen]] / np.log(10) if row["runs"] else np.log10(n[at[seen]] + 1.0)
                rows, sums = used.tobytes(), np.stack([np.bincount(own, part, len(used)) for part in found], axis=1).tobytes()
                known = np.bincount(own, seen & (not row["runs"]), len(used)).astype("<u4").tobytes()
            for name, value in zip(out, (row["origin"], rows, sums, known, row["facts"]), strict=True):
                out[name].append(value)
        return pa.table({name: pa.array(values, pa.int32() if name == "origin" else pa.binary()) for name, values in out.items()})

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        joined = lambda name, kind, some: np.frombuffer(b"".join(row[name] for row in rows if bool(row["facts"]) == some), kind)
        facts = np.empty(len(joined("rows", "<u4", True)), _FACTS)
        facts[joined("rows", "<u4", True)] = joined("facts", _FACTS, True)
        at, sums = joined("rows", "<u4", False), joined("sums", "<f8", False).reshape(-1, 2)
        base_score = facts["base"] + np.bincount(at, sums[:, 0], len(facts))
        score = base_score + facts["gain"] / np.log(10) + np.bincount(at, sums[:, 1], len(facts))
        n_known = facts["n_known"] + np.bincount(at, joined("known", "<u4", False), len(facts)).astype(np.int64)
        return pa.table({"doc_id": pa.array(facts["doc_id"], mask=facts["null_id"]), "n_tokens": facts["n_tokens"], "n_known": n_known, "base_score": base_score, "score": score})

    none = F.lit(b"")
    table = counts.select("bucket", "words", "counts", none.alias("terms"))
    if terms is not None:
        table = table.unionByName(terms.withColumn("counts", none))
    table = table.withColumns({"origin": F.lit(0), "runs": F.lit(False), "rows": none, "facts": none})
    turns, scored = min(MOST_TURNS, 1 + (size or 0) // TURN_BYTES), None
    for turn in range(turns):
        with _brief_shuffles(spark):
            own = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(turns)) == turn)
            answered = own.mapInArrow(ask, _ASKED).unionByName(table).groupBy("bucket").applyInArrow(answer, _ANSWERED)
            found = answered.groupBy("origin").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base_score double, score double").checkpoint()
        scored = found if scored is None else scored.unionByName(found)
    _drop(spark, folder)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document; one document in seven, by the CRC of its id, is never learnt from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
