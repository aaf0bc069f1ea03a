"""Language identification by cross-parsing.

Each language is known by a suffix automaton of some of its labelled text. A text is cut
greedily into the longest phrases that occur in that text; the language that needs the
fewest phrases, normalised by the information of one phrase, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.textbytes import LOWER, keeps_other_columns, row_slices, text_bytes, with_fields

UNKNOWN = "und"
SAMPLE_DOCS = 60
SAMPLE_CHARS = 400
SYMBOLS = 64
BLOCK = 256


def training_samples(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Labelled text per language: `chars` characters of each of `docs` rows chosen by a hash.

    This bounded sample is all that the automata are built from (24,000 characters a
    language by default). Rows need doc_id, text and lang; null texts and languages don't
    count.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("lang", "doc_id").withColumn("at", F.row_number().over(order)).where(F.col("at") <= docs)
    # A hashed place in the whole text: openings are often the same on all pages of a site.
    place = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - chars + 1, F.lit(1))) + 1).cast("int")
    texts = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "doc_id", F.substring("text", place, F.lit(chars)).alias("text"))
    found: dict[str, list[str]] = {}
    for lang, _, text in sorted(texts.collect()):
        found.setdefault(lang, []).append(text)
    return {lang: "\n".join(texts[:docs]).encode() for lang, texts in found.items()}


def _byte_symbols(samples: dict[str, bytes]) -> np.ndarray:
    """Symbol of each byte: 0 is kept for padding, 1 for white space, digits and signs, the last for bytes that no sample has."""
    counts = np.bincount(LOWER[np.frombuffer(b"".join(samples.values()), np.uint8)], minlength=256)
    letters = [b for b in range(256) if b >= 128 or 97 <= b <= 122]
    common = sorted((b for b in letters if counts[b]), key=lambda b: (-counts[b], b))[: SYMBOLS - 3]
    symbols = np.ones(256, np.uint8)
    symbols[letters] = SYMBOLS - 1
    symbols[common] = np.arange(2, 2 + len(common))
    return symbols[LOWER]


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


def _parse_table(text: list[int]) -> np.ndarray:
    """For each state and symbol, twice the next state's row plus 1 where a new phrase begins."""
    moves = _automaton(text)
    restart = np.ones(SYMBOLS, np.int32)
    for symbol, to in moves[0].items():
        restart[symbol] = to * SYMBOLS * 2 + 1
    table = np.tile(restart, (len(moves), 1))
    for state, following in enumerate(moves):
        for symbol, to in following.items():
            table[state, symbol] = to * SYMBOLS * 2
    table[:, 0] = np.arange(len(moves)) * SYMBOLS * 2
    return table.ravel()


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, list[tuple[np.ndarray, float]]]:
    symbols = _byte_symbols(dict(samples))
    coded = [symbols[np.frombuffer(text, np.uint8)].tolist() for _, text in samples]
    return symbols, [(_parse_table(text), float(np.log(len(text) + 1))) for text in coded]


def phrase_costs(data: np.ndarray, offsets: np.ndarray, samples: dict[str, bytes]) -> np.ndarray:
    """Phrases times the logarithm of the sample's length, per language (in name order) and text.

    Texts are parsed in blocks of 256 bytes side by side; a phrase ends with its block.
    """
    symbols, parsers = _parsers(tuple(sorted(samples.items())))
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    text = np.repeat(np.arange(len(lengths)), blocks)
    first = np.cumsum(blocks) - blocks
    starts = offsets[text] + (np.arange(len(text)) - first[text]) * BLOCK
    costs = np.empty((len(parsers), len(lengths)))
    padded = np.concatenate([symbols[data], np.zeros(BLOCK, np.uint8)])
    steps = np.empty((BLOCK, len(starts)), np.uint8)
    for k in range(BLOCK):
        steps[k] = np.where(starts + k < offsets[text + 1], padded[starts + k], 0)
    for k, (table, bits) in enumerate(parsers):
        state, phrases = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        for step in steps:
            state = table.take((state >> 1) + step)
            phrases += state & 1
        costs[k] = (np.bincount(text, phrases, len(lengths)) + 1) * bits
    return costs


@keeps_other_columns("text")
def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Add lang_pred and score to documents; `samples` holds labelled text per language.

    lang_pred is `und` with score 0 where the text is null, empty or without a letter, or
    no language is known. Ties go to the first language in name order. score is the
    winner's share when costs are read as negative log-likelihoods, between 0 and 1.
    Columns of these two names in the input are replaced; rows are kept as they are,
    repeated ones included.
    """
    docs = docs.drop("lang_pred", "score")
    names = [*sorted(samples), UNKNOWN]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            known = np.array(batch.column("has_letter").fill_null(False)) & bool(samples)
            best, score = np.full(batch.num_rows, len(samples)), np.zeros(batch.num_rows)
            if known.any():
                costs = phrase_costs(*text_bytes(batch.column("text")), samples)
                best = np.where(known, costs.argmin(axis=0), best)
                score = np.where(known, 1 / np.exp(np.maximum(costs.min(axis=0) - costs, -700)).sum(axis=0), 0.0)
            kept = batch.drop_columns(["has_letter"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([names[k] for k in best], pa.string()), pa.array(score)], names=[*kept.schema.names, "lang_pred", "score"])

    flagged = docs.withColumn("has_letter", F.col("text").rlike("\\p{L}"))
    return flagged.mapInArrow(run, with_fields(docs, "lang_pred string, score double"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by the CRC of its id, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    samples = training_samples(docs.where(~is_held_out()))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
