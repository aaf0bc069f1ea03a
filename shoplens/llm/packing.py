"""Pack token ids into training sequences of one length, balanced by what attention costs.

A sequence costs a linear part for its tokens and a quadratic part for each piece of a
document in it. Documents are placed in descending order, each into the sequence of lowest
cost that still has room for it, and cut only where no sequence has. The sequences of a block
of documents hold exactly its tokens: all are full but the last few, whose lengths are powers
of two, so nothing needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.chunks import packed_ids
from shoplens.llm.textbytes import row_slices, tokenizer_file
from shoplens.llm.token_files import TOKENIZER, byte_tokenizer

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# Cost of attention between two tokens, in units of the linear cost of one token.
PAIR_COST = 1 / 1024


def sequence_rooms(tokens: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that hold exactly this many tokens: as many full ones as possible, then powers of two."""
    rest = tokens % capacity
    return np.array([capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def pack(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS, pair_cost: float = PAIR_COST) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) of documents with these numbers of tokens, in document order."""
    whole = sizes // capacity
    full = int(whole.sum())
    owners = np.repeat(np.arange(len(sizes)), whole)
    starts = (np.arange(full) - (np.cumsum(whole) - whole)[owners]) * capacity
    long = np.stack([owners, starts, np.full(full, capacity), np.arange(full), np.zeros(full, np.int64)], axis=1)

    # Pieces as long as a sequence fill one each; the others compete for the sequences behind those.
    size = sequence_rooms(int(sizes.sum()), capacity)[full:]
    room, cost, pieces = size.copy(), np.zeros(len(size)), []
    rests = sizes - whole * capacity
    for document in np.argsort(-rests, kind="stable")[: np.count_nonzero(rests)]:
        at, left = int(whole[document]) * capacity, int(rests[document])
        while left:
            fits = room >= left
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            length = min(left, int(room[to]))
            pieces.append((document, at, length, full + to, size[to] - room[to]))
            room[to] -= length
            cost[to] += length + pair_cost * length * length
            at, left = at + length, left - length
    found = np.concatenate([long, np.array(pieces, np.int64).reshape(-1, 5)])
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = END_OF_DOCUMENT, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents and pack them: one row for each piece, with its ids and its place in a sequence.

    Columns: doc_id, start (tokens of the document before the piece), length, token_ids
    (binary, little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id and
    offset (tokens of the sequence before the piece). A null text is empty and gives the end id
    alone. Rows without an id and repeated rows are packed like any other. Blocks of about 4 MB
    of text are packed apart, where they are read, so nothing is shuffled; `docs` must come in
    the same partitions when a task runs again, as files do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = byte_tokenizer(tokenizer), TaskContext.get().partitionId() << 32
        for batch in row_slices(batches):
            ids, starts = encoder.encode(batch.column("text"), end_id)
            sizes = np.diff(starts)
            document, start, length, sequence, offset = pack(sizes, capacity).T
            # Pieces come in document order and cover each document, so their ids stand in a row already.
            bounds = np.concatenate([[0], np.cumsum(length)])
            columns = [batch.column("doc_id").take(pa.array(document)), start, length, packed_ids(ids, bounds), sizes[document], first + sequence, offset]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            first += int(sequence.max(initial=-1)) + 1

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the token ids of every document lie in sequences of 1024 tokens."""
    found = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file(TOKENIZER))
    return found.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
