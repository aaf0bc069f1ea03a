"""Remove long strings that occur more than once, by a distributed difference cover.

A suffix array would bring equal strings together by sorting all suffixes. Equality to a
fixed depth needs only some of them: the positions of a difference cover modulo v hold, for
any two places, a shift below v that leads both to sampled positions. So

1. every sampled position is named by the hash of the tuple that starts there, and names are
   brought together by bucket and sorted (equal names are equal tuples);
2. the names are carried on to the longer string around each sample, the recursion's next
   names: where two of these agree, every window in them is repeated;
3. the remaining windows, at the ends of repeated passages, are those of unsampled positions:
   their order is settled by merging them through the samples they contain, each with the
   windows of all others that share a sampled name, again by sorted names.

Names are hashes instead of ranks, so no step needs a total order over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.textbytes import TILE_BYTES, RangeHash, by_bucket, keeps_other_columns, row_slices, text_bytes, with_fields
from shoplens.session import shared_dir

MIN_BYTES = 400
BUCKET_BYTES = 16 << 20
BROADCAST_BYTES = 48 << 20
SLICE_BYTES = 2 << 20

#: Perfect difference sets: every difference modulo the key occurs between two members.
COVERS = {
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
    183: (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175),
}

_PACKED = "bucket int, names binary, contexts binary, rows binary, places binary, known binary, docs binary"
_SHARDED = "shard int, row_keys array<long>, repeated array<binary>, unsure array<binary>"
_FOUND = "row_key long, repeated binary, unsure binary"


def _narrow(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(content: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(content) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(content, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def merged(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Union of half-open intervals, as rows (start, stop) in ascending order."""
    if not len(starts):
        return np.empty((0, 2), np.int64)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)]], axis=1).astype(np.int64)


def _pack(names: np.ndarray, contexts: np.ndarray, width: int, rows: np.ndarray, places: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[dict]:
    """One record a bucket; of entries that agree in name and context only the first is sent, marked as known to repeat."""
    order = np.lexsort((contexts, names))
    same = (names[order][1:] == names[order][:-1]) & (contexts[order][1:] == contexts[order][:-1])
    first = np.concatenate([[True], ~same])
    again = np.concatenate([same, [False]]) & first
    sent, known = order[first], again[first]
    back = np.argsort(sent, kind="stable")
    sent, known = sent[back], known[back]
    for bucket, part in by_bucket(names[sent], buckets):
        part = np.sort(part)
        at = sent[part]
        used, own = np.unique(rows[at], return_inverse=True)
        yield {
            "bucket": bucket,
            "names": _narrow(names[at], width),
            "contexts": _narrow(contexts[at], 6) if contexts.any() else b"",
            "rows": own.astype("<u4").tobytes(),
            "places": places[at].astype("<u4").tobytes(),
            "known": np.packbits(known[part]).tobytes(),
            "docs": docs[used].astype("<i8").tobytes(),
        }


def _repeated_here(names: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Which entries agree with another one of the same slice."""
    order = np.lexsort((contexts, names))
    same = (names[order][1:] == names[order][:-1]) & (contexts[order][1:] == contexts[order][:-1])
    out = np.zeros(len(names), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """names, contexts, known, doc ids and places of all entries of a bucket."""
    parts: list[tuple[np.ndarray, ...]] = []
    for row in table.to_pylist():
        names = _widen(row["names"], width)
        contexts = _widen(row["contexts"], 6) if row["contexts"] else np.zeros(len(names), np.uint64)
        docs = np.frombuffer(row["docs"], "<i8")[np.frombuffer(row["rows"], "<u4")]
        known = np.unpackbits(np.frombuffer(row["known"], np.uint8), count=len(names)).astype(bool)
        parts.append((names, contexts, known, docs, np.frombuffer(row["places"], "<u4").astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _by_document(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray, repeated: np.ndarray, unsure: np.ndarray) -> pa.Table:
    """One row a document with the unions of its repeated and of its unsure intervals of window starts."""
    order = np.argsort(docs, kind="stable")
    docs, starts, stops, repeated, unsure = (x[order] for x in (docs, starts, stops, repeated, unsure))
    ids, firsts = np.unique(docs, return_index=True)
    rows = []
    for a, b in zip(firsts, [*firsts[1:], len(docs)], strict=False):
        rows.append([merged(starts[a:b][kind[a:b]], stops[a:b][kind[a:b]]).astype("<u4").tobytes() for kind in (repeated, unsure)])
    return pa.table({"row_key": pa.array(ids, pa.int64()), "repeated": pa.array([r[0] for r in rows], pa.binary()), "unsure": pa.array([r[1] for r in rows], pa.binary())})


def _sharded(found: pa.Table, shards: int) -> pa.Table:
    """Rows of documents packed into one row for each shard of documents, so that answers don't grow with documents times buckets."""
    shard = found["row_key"].to_numpy() % shards
    order = np.argsort(shard, kind="stable")
    ids, firsts = np.unique(shard[order], return_index=True)
    offsets = pa.array([*firsts, len(order)], pa.int32())
    lists = {new: pa.ListArray.from_arrays(offsets, found[old].take(pa.array(order)).combine_chunks()) for new, old in (("row_keys", "row_key"), ("repeated", "repeated"), ("unsure", "unsure"))}
    return pa.table({"shard": pa.array(ids, pa.int32())} | lists)


def _gathered(table: pa.Table) -> pa.Table:
    """One row a document from all answers of a shard."""
    held: dict[int, tuple[list[bytes], list[bytes]]] = {}
    for row in table.to_pylist():
        for key, repeated, unsure in zip(row["row_keys"], row["repeated"], row["unsure"], strict=True):
            both = held.setdefault(key, ([], []))
            both[0].append(repeated)
            both[1].append(unsure)
    packed = [[_intervals(both[k]).astype("<u4").tobytes() for both in held.values()] for k in (0, 1)]
    return pa.table({"row_key": pa.array(held, pa.int64()), "repeated": pa.array(packed[0], pa.binary()), "unsure": pa.array(packed[1], pa.binary())})


def _known_here(found: pa.Table, buckets: int) -> list[dict]:
    """Records that carry what a slice found out alone past the comparison, in buckets below zero."""
    rows = zip(found["row_key"].to_pylist(), found["repeated"].to_pylist(), strict=True)
    return [{"bucket": -1 - key % buckets, "names": repeated, "docs": np.array([key], "<i8").tobytes()} | dict.fromkeys(("contexts", "rows", "places", "known"), b"") for key, repeated in rows]


def _passed_on(table: pa.Table) -> pa.Table | None:
    if table["bucket"][0].as_py() >= 0:
        return None
    keys = np.frombuffer(b"".join(table["docs"].to_pylist()), "<i8")
    return pa.table({"row_key": pa.array(keys, pa.int64()), "repeated": table["names"], "unsure": pa.array([b""] * len(keys), pa.binary())})


def _cover(length: int) -> tuple[int, np.ndarray]:
    """A difference cover that leaves tuples of more than half the length, and which residues it has."""
    fitting = [v for v in COVERS if 2 * v <= length]
    if not fitting:
        raise ValueError(f"repeated strings must have at least {2 * min(COVERS)} bytes")
    has = np.zeros(max(fitting), bool)
    has[list(COVERS[max(fitting)])] = True
    return max(fitting), has


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Names and contexts of the sampled positions: (name, context, row, place in the text)."""
    v, has = _cover(length)
    for a in range(0, len(data), TILE_BYTES):
        b = min(len(data), a + TILE_BYTES)
        low, high = max(0, a - v), min(len(data), b + length)
        rows = np.repeat(np.arange(len(offsets) - 1), np.clip(offsets[1:], a, b) - np.clip(offsets[:-1], a, b))
        at = np.arange(a, b)
        keep = has[(at - offsets[rows]) % v]
        at, rows = at[keep], rows[keep]
        start, end = offsets[rows], offsets[rows + 1]
        left, right = np.maximum(start, at - v + 1), np.minimum(end, at + length)
        keep = (at + length - v + 1 <= end) & (right - left >= length)
        at, rows, start, left, right = at[keep], rows[keep], start[keep], left[keep], right[keep]
        ranges = RangeHash(data[low:high])
        names = ranges(at - low, at - low + length - v + 1)
        contexts = (ranges(left - low, right - low) ^ ((at - left).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) >> np.uint64(16)
        yield names, contexts, rows, at - start


def _records(records: list[dict], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_pydict({name: [r[name] for r in records] for name in names}, schema=pa.schema([(n, pa.int32() if n == "bucket" else pa.binary()) for n in names]))


def _intervals(packed: list[bytes]) -> np.ndarray:
    pairs = np.frombuffer(b"".join(packed), "<u4").astype(np.int64).reshape(-1, 2)
    return merged(pairs[:, 0], pairs[:, 1])


def _beside(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join small facts to documents; they are broadcast only if their measured size is small."""
    n, size = found.agg(F.count("*"), F.sum(F.aggregate(found.columns[1], F.lit(0), lambda total, part: total + F.length(part)))).first()
    return docs.join(F.broadcast(found) if 64 * n + (size or 0) <= BROADCAST_BYTES else found, "row_key", how)


def repeated_starts(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Where strings of `length` bytes start that start anywhere else too: (row_key, repeated).

    Takes row_key and text; `repeated` lists packed pairs of unsigned 32-bit start and end
    offsets of such starts. They may reach beyond the last full window of a text.
    """
    shared_dir(docs.sparkSession)
    v, _ = _cover(length)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(total * 1.4) // BUCKET_BYTES))

    def name_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, limit=SLICE_BYTES):
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            for names, contexts, rows, places in _samples(*text_bytes(batch.column("text")), length):
                if len(names):
                    here = _repeated_here(names, contexts)
                    at = places[here]
                    all_, none = np.ones(len(at), bool), np.zeros(len(at), bool)
                    known = _known_here(_by_document(keys[rows[here]], np.maximum(0, at - v + 1), at + 1, all_, none), buckets)
                    yield _records([*_pack(names, contexts, 4, rows, places, keys, buckets), *known], _PACKED)

    def compare_names(table: pa.Table) -> pa.Table:
        if (passed := _passed_on(table)) is not None:
            return _sharded(passed, buckets)
        entries = _unpack(table, 4)
        order = np.lexsort((entries[1], entries[0]))
        names, contexts, known, keys, places = (x[order] for x in entries)
        new_name = np.concatenate([[True], names[1:] != names[:-1]])
        new_context = new_name | np.concatenate([[True], contexts[1:] != contexts[:-1]])
        of_name, of_context = np.cumsum(new_name) - 1, np.cumsum(new_context) - 1
        whole = (np.bincount(of_context) > 1)[of_context] | known
        asks = ~whole & (np.bincount(of_name) > 1)[of_name]
        unsure = asks | (whole & new_context & (np.bincount(of_name, asks) > 0)[of_name])
        keep = whole | unsure
        places = places[keep]
        return _sharded(_by_document(keys[keep], np.maximum(0, places - v + 1), places + 1, whole[keep], unsure[keep]), buckets)

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, limit=SLICE_BYTES):
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column("text"))
            rows, starts = [], []
            for row, packed in enumerate(batch.column("unsure").to_pylist()):
                for a, b in np.minimum(_intervals(packed), offsets[row + 1] - offsets[row] - length + 1).tolist():
                    starts.append(np.arange(offsets[row] + a, offsets[row] + b))
                    rows.append(np.full(len(starts[-1]), row))
            if not starts:
                continue
            rows, starts = np.concatenate(rows), np.concatenate(starts)
            at = 0
            while at < len(starts):
                to = int(np.searchsorted(starts, starts[at] + TILE_BYTES))
                low = starts[at]
                names = RangeHash(data[low : starts[to - 1] + length])(starts[at:to] - low, starts[at:to] - low + length)
                own, places, none = rows[at:to], starts[at:to] - offsets[rows[at:to]], np.zeros(to - at, np.uint64)
                here = _repeated_here(names, none)
                known = _by_document(keys[own[here]], places[here], places[here] + 1, np.ones(here.sum(), bool), np.zeros(here.sum(), bool))
                yield _records([*_pack(names, none, 8, own, places, keys, buckets), *_known_here(known, buckets)], _PACKED)
                at = to

    def compare_windows(table: pa.Table) -> pa.Table:
        if (passed := _passed_on(table)) is not None:
            return _sharded(passed, buckets)
        names, _, known, keys, places = _unpack(table, 8)
        _, of_name, counts = np.unique(names, return_inverse=True, return_counts=True)
        keep = (counts > 1)[of_name] | known
        places = places[keep]
        return _sharded(_by_document(keys[keep], places, places + 1, np.ones(len(places), bool), np.zeros(len(places), bool)), buckets)

    found = docs.select("row_key", "text").mapInArrow(name_samples, _PACKED).groupBy("bucket").applyInArrow(compare_names, _SHARDED).groupBy("shard").applyInArrow(_gathered, _FOUND).checkpoint()
    unsure = found.where("length(unsure) > 0").select("row_key", F.array("unsure").alias("unsure"))
    windows = _beside(docs.select("row_key", "text"), unsure, "inner")
    settled = windows.mapInArrow(name_windows, _PACKED).groupBy("bucket").applyInArrow(compare_windows, _SHARDED).groupBy("shard").applyInArrow(_gathered, _FOUND)
    return found.unionByName(settled).where("length(repeated) > 0").groupBy("row_key").agg(F.collect_list("repeated").alias("repeated"))


@keeps_other_columns("doc_id", "text")
def remove_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Add to documents what is left of their text without repeated strings, and what was removed.

    Every byte covered by a string of `length` bytes that also starts anywhere else, in the
    same text or another, is removed, in all its places. Strings are judged on the texts as
    given, never across two of them. Adds kept_bytes (binary: the cut may fall inside a
    character), n_removed (bytes) and n_spans (runs removed), and replaces columns of these
    names. A null text counts as empty; texts below `length` bytes stay whole; all rows stay,
    and a repeated row counts as another place.
    """
    columns = [c for c in docs.columns if c not in ("kept_bytes", "n_removed", "n_spans")]
    keyed = docs.select(*[F.col(f"`{c}`") for c in columns], F.xxhash64("doc_id", "text").alias("row_key"))
    starts = repeated_starts(keyed.select("row_key", "text"), length).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, limit=SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            kept, removed, spans = [], [], []
            for row, packed in enumerate(batch.column("repeated").to_pylist()):
                text = data[offsets[row] : offsets[row + 1]]
                runs = np.minimum(_intervals(packed or []), len(text) - length + 1)
                runs = merged(runs[:, 0], runs[:, 1] + length - 1)
                edges = [0, *runs.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
                spans.append(len(runs))
            own = batch.select(columns)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=[*columns, "kept_bytes", "n_removed", "n_spans"])

    schema = with_fields(keyed.drop("row_key"), "kept_bytes binary, n_removed long, n_spans long")
    return _beside(keyed, starts, "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = remove_repeats(docs)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
