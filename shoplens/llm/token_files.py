"""Token ids of documents in seekable Zstandard files.

A file holds the ids of many documents in a row, as little-endian unsigned 32-bit integers,
in independent Zstandard frames of whole documents. Behind them come two skippable frames:
an index (each document's id and where its ids end) and the seek table of the public
seekable format: compressed size, size and checksum of every frame. Any Zstandard reader can
decompress a whole file; `TokenFile` decompresses only the frames of requested documents.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.chunks import ChunkTable, split_at_spaces
from shoplens.llm.textbytes import row_slices, tokenizer_file
from shoplens.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
FRAME_BYTES = 1 << 20

_INDEX_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_INDEX = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("end", "<i8")])
_LAST_ID = (1 << 63) - 1


class ByteTokenizer:
    """Byte-level BPE ids of texts; equals the library's encoding of each whole text.

    The tokenizer's split pattern never joins a space that precedes a visible character to
    what stands before it, so a text can be cut there and each distinct chunk encoded once.
    Chunks are merged by tiktoken with the tokenizer's own vocabulary, which is several times
    faster, and long ones by the tokenizer itself. Strings of special tokens are ordinary text.
    """

    _PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    _UNEVEN = r" ([\s\v\x1c-\x1f\x{85}\pZ]|$)"
    _CUT = re.compile(" (?=[^\\s\x1c-\x1f\x85\xa0])")
    _LONG = 500

    def __init__(self, file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, piece)): k for piece, k in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        merged = [self.tokenizer.token_to_id("".join(pair)) for pair in _merges(file)]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids must follow the order of its merges")
        self.fast = tiktoken.Encoding("words", pat_str=self._PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(piece) for piece in ranks]
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Chunks behind a space are encoded in a row and told apart by their bytes, others one by one."""
        joined, other, found = [], [], []
        for chunk in chunks:
            (joined if 1 < len(chunk) < self._LONG and chunk[0] == " " and not chunk[1].isspace() else other).append(chunk)
        for chunk in other:
            found.append(self.fast.encode_ordinary(chunk) if len(chunk) < self._LONG else self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        ids = self.fast.encode_to_numpy("".join(joined), disallowed_special=()).astype(np.uint32) if joined else np.empty(0, np.uint32)
        ends = np.cumsum([len(chunk.encode()) for chunk in joined])
        bounds = np.concatenate([[0], np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1])
        sizes = np.concatenate([np.diff(bounds), [len(part) for part in found]]).astype(np.int64)
        return joined + other, np.concatenate([ids, *(np.array(part, np.uint32) for part in found)]), sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each with the end id behind it, and where each text's start (one more at the end). A null text is empty."""
        words = split_at_spaces(pc.fill_null(texts.cast(pa.string()), ""), self._UNEVEN, self._CUT.split)
        firsts = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        heads = coded.take(pa.array(firsts[:-1])).cast(pa.string()).to_pylist()
        rest = [f" {word}" for word in coded.dictionary.to_pylist()]
        places = self.table.find(rest + heads)
        at = places[coded.indices.to_numpy()]
        at[firsts[:-1]] = places[len(rest) :]
        ids, starts = self.table.join(at, firsts)
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def _merges(file: bytes) -> list[tuple[str, str]]:
    return [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in json.loads(file)["model"]["merges"]]


@lru_cache(maxsize=1)
def byte_tokenizer(file: bytes) -> ByteTokenizer:
    """One tokenizer a process, so that its table serves all tasks that run there."""
    return ByteTokenizer(file)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_token_file(out, documents: Iterable[tuple[int | None, bytes]], frame_bytes: int = FRAME_BYTES) -> tuple[int, int]:
    """Write (doc_id, packed ids) pairs to a binary stream; returns the numbers of documents and ids."""
    packer = zstandard.ZstdCompressor(level=3)
    index, frames, held, end = [], [], [], 0

    def flush() -> None:
        if content := b"".join(held):
            out.write(packed := packer.compress(content))
            frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        held.clear()

    size = 0
    for doc_id, ids in documents:
        if held and size + len(ids) > frame_bytes:
            flush()
            size = 0
        held.append(ids)
        size += len(ids)
        end += len(ids) // 4
        # A document without an id stands at the id before it, which keeps the index in order.
        place = (index[-1][0] if index else _LAST_ID) if doc_id is None else doc_id
        index.append((place, doc_id is None, end))
    flush()
    out.write(_skippable(_INDEX_MAGIC, packer.compress(np.array(index, _INDEX).tobytes())))
    table = np.array(frames, _ENTRY).tobytes()
    out.write(_skippable(_TABLE_MAGIC, table + _FOOTER.pack(len(frames), _CHECKSUMS, _SEEKABLE_MAGIC)))
    return len(index), end


class TokenFile:
    """Random access to the documents of a token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        frames, _, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("not a seekable Zstandard file")
        table_at = size - _FOOTER.size - frames * _ENTRY.itemsize
        self.frames = np.frombuffer(source.read_at(frames * _ENTRY.itemsize, table_at), _ENTRY)
        self.packed_at = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.ids_at = np.concatenate([[0], np.cumsum(self.frames["size"], dtype=np.int64)]) // 4
        index_at = int(self.packed_at[-1])
        _, length = struct.unpack("<II", source.read_at(8, index_at))
        self.index = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read_at(length, index_at + 8)), _INDEX) if length else np.empty(0, _INDEX)
        self.starts = np.concatenate([[0], self.index["end"]])

    def frame(self, k: int) -> np.ndarray:
        """Ids of one frame; fails if its checksum doesn't match."""
        packed, size, checksum = (int(x) for x in self.frames[k])
        content = zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, int(self.packed_at[k])), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(content, "<u4")

    def doc_id(self, row: int) -> int | None:
        return None if self.index["no_id"][row] else int(self.index["doc_id"][row])

    def documents(self, rows: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start in the file, ids) of the documents at the given places of the index, or of all."""
        at, ids = -1, np.empty(0, "<u4")
        for row in range(len(self.index)) if rows is None else rows:
            start, end = int(self.starts[row]), int(self.starts[row + 1])
            if start == end:
                yield self.doc_id(row), start, ids[:0]
                continue
            k = int(np.searchsorted(self.ids_at, start, side="right")) - 1
            if k != at:
                at, ids = k, self.frame(k)
            yield self.doc_id(row), start, ids[start - self.ids_at[k] : end - self.ids_at[k]]

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of each document with this id; the index must be in ascending order."""
        first, last = (np.searchsorted(self.index["doc_id"], doc_id, side) for side in ("left", "right"))
        return [ids for found, _, ids in self.documents(range(first, last)) if found == doc_id]


def write_tokens(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = END_OF_TEXT) -> DataFrame:
    """Encode documents and write their ids under `folder` in ascending doc_id order, one file a task.

    Returns the list of files, in order: file, first_doc, n_docs, start (ids in all files
    before) and n_ids. A null text counts as empty and gives the end id alone; documents
    without an id come last; equal ids are all kept. A repeated or failed attempt of a
    task leaves a file of its own that is not in the list. `folder` must be a place that all
    executors reach (a URI that pyarrow understands, or a path).
    """
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder.removeprefix('file:'))}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = byte_tokenizer(tokenizer), []  # the first document's id, once there is one

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in row_slices(batches):
                ids, starts = encoder.encode(batch.column("text"), end_id)
                for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                    first or first.append(doc_id)
                    yield doc_id, ids[starts[k] : starts[k + 1]].astype("<u4").tobytes()

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"ids-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            n_docs, n_ids = write_token_file(out, encoded())
        if n_docs:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array(first, pa.int64()), pa.array([n_docs]), pa.array([n_ids])], names=["file", "first_doc", "n_docs", "n_ids"])

    order = F.col("doc_id").asc_nulls_last()
    ordered = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
    written = ordered.mapInArrow(run, "file string, first_doc long, n_docs long, n_ids long").collect()
    rows, start = [], 0
    for file, first_doc, n_docs, n_ids in sorted(written, key=lambda row: (row["first_doc"] is None, row["first_doc"])):
        rows.append((file, first_doc, n_docs, start, n_ids))
        start += n_ids
    return docs.sparkSession.createDataFrame(rows, "file string, first_doc long, n_docs long, start long, n_ids long")


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before) and token_ids (binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as source:
                    held, size = [], 0
                    for doc_id, start, ids in TokenFile(source).documents():
                        held.append((doc_id, row["start"] + start, ids.tobytes()))
                        size += 4 * len(ids)
                        if size > 4 * FRAME_BYTES:
                            yield _token_batch(held)
                            held, size = [], 0
                    if held:
                        yield _token_batch(held)

    files = files.repartition(max(1, files.count()), "file")
    return files.mapInArrow(run, "doc_id long, start long, token_ids binary")


def _token_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], names=["doc_id", "start", "token_ids"])


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back and describe each document from there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_tokens(docs, run_dir(spark, "token-files"), tokenizer_file(TOKENIZER))
    found = read_tokens(files)
    return found.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
