"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece turns spaces into markers and merges pieces inside the marked text. When no
piece of the model holds a marker behind another character, pieces cannot cross from one
marked word into the next, so each distinct marked word is segmented once and the ids are
joined back by position. A model without that property is refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.chunks import ChunkTable, packed_ids, split_at_spaces
from shoplens.llm.textbytes import row_slices, tokenizer_file, with_fields

MODEL = "piece_bpe_32k.model"
MARKER = "\u2581"
_MARKED_WORDS = re.compile(" +[^ ]*")


def _check_model(model: sentencepiece.SentencePieceProcessor) -> None:
    for k in range(model.get_piece_size()):
        if re.search(f"[^{MARKER}]{MARKER}", model.id_to_piece(k)):
            raise ValueError(f"piece {k} of the model crosses a white-space marker")
    if model.encode("a  b") == model.encode("a b") or not model.id_to_piece(model.encode("a")[0]).startswith(MARKER):
        raise ValueError("the model must keep white space and mark the first word")


class PieceCodec:
    """Encodes and decodes texts; equals the library's encode and decode of each whole text."""

    def __init__(self, model_bytes: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        _check_model(self.model)
        self.marker = [self.model.piece_to_id(MARKER)]
        self.table = ChunkTable(self._encode)
        self.changed: dict[str, str] = {}

    def _encode(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if not self.table.at:
            self.changed = {}
        ids = [found or self.marker for found in self.model.encode(words, num_threads=1)]
        decoded = self.model.decode(ids, num_threads=1)
        if decoded != words:
            self.changed.update((word, text) for word, text in zip(words, decoded, strict=True) if word != text)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return words, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids with the begin and end id, as little-endian unsigned 32-bit integers, and the texts that they decode to. A null text is empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), MARKER, " ")
        words = split_at_spaces(texts, "^ |  | $|^$", lambda text: [word[1:] for word in _MARKED_WORDS.findall(f" {text}")] if text else [])
        firsts = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ids, starts = self.table.join(self.table.find(distinct)[coded.indices.to_numpy()], firsts)
        marks = np.tile([self.model.bos_id(), self.model.eos_id()], len(texts))
        ids = np.insert(ids, np.stack([starts[:-1], starts[1:]], axis=1).ravel(), marks)
        return packed_ids(ids, starts + 2 * np.arange(len(starts))), self._decoded(texts, firsts, coded, distinct)

    def _decoded(self, texts: pa.Array, firsts: np.ndarray, coded: pa.DictionaryArray, distinct: list[str]) -> pa.Array:
        """The texts, joined anew from decoded words where a word doesn't decode to itself."""
        changed = np.fromiter(map(self.changed.__contains__, distinct), bool, len(distinct))
        if not changed.any():
            return texts
        at, found = coded.indices.to_numpy(), texts.to_pylist()
        hits = np.concatenate([[0], np.cumsum(changed[at])])[firsts]
        for row in np.flatnonzero(np.diff(hits)):
            words = [distinct[k] for k in at[firsts[row] : firsts[row + 1]]]
            found[row] = " ".join([self.changed.get(word, word) for word in words])
        return pa.array(found, pa.string())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec a process, so that its table serves all tasks that run there."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add piece_ids (binary, little-endian unsigned 32-bit, with begin and end id) and decoded_text to documents.

    `model` holds the bytes of a SentencePiece model file. A null text counts as empty and
    gives the begin and end id alone. Columns of these two names in the input are replaced.
    """
    docs = docs.drop("piece_ids", "decoded_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in row_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, *codec(batch.column("text"))], names=[*batch.schema.names, "piece_ids", "decoded_text"])

    return docs.mapInArrow(run, with_fields(docs, "piece_ids binary, decoded_text string"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = encode_pieces(docs, tokenizer_file(MODEL))
    return found.select(
        "doc_id",
        (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
