"""Operators on texts against brute force, the tokenizer libraries and exact round trips."""

import glob
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import prose
from shoplens.llm import filters, fingerprints, jaccard, language, mixing, repeats, scoring, token_files
from shoplens.llm.pieces import MODEL, encode_pieces
from shoplens.llm.textbytes import tokenizer_file

SCHEMA = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_strings_match_brute_force(spark, odd_texts):
    length = 200
    texts = [(text or "").encode() for _, text in odd_texts]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(odd_texts, SCHEMA), length).collect()}
    for (doc_id, _), text in zip(odd_texts, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            gone[k : k + length] |= seen[text[k : k + length]] > 1
        assert bytes(got[doc_id]["kept_bytes"]) == bytes(np.frombuffer(text, np.uint8)[~gone]), doc_id
        assert got[doc_id]["n_removed"] == gone.sum()


@pytest.mark.parametrize("v", repeats.COVERS)
def test_difference_covers_are_complete(v):
    assert {(a - b) % v for a in repeats.COVERS[v] for b in repeats.COVERS[v]} == set(range(v))


def test_jaccard_groups_match_brute_force(spark, odd_texts):
    sets = {}
    for doc_id, text in odd_texts:
        words = words_of(text)
        sets[doc_id] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.jaccard_groups(spark.createDataFrame(odd_texts, SCHEMA)).collect()}
    assert got == {doc_id: (len(s), group[doc_id]) for doc_id, s in sets.items()}


def test_language_of_made_up_texts(spark):
    samples = {"de": "der hund und die katze schlafen nicht ".encode() * 20, "en": "the dog and the cat are not asleep ".encode() * 20}
    docs = spark.createDataFrame([(1, "the cat and the dog", "x"), (2, "die katze und der hund", "y"), (3, None, None), (4, "12 !", "z")], "doc_id long, text string, score string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(docs, samples).collect()}
    assert [got[k][0] for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_mix_meets_targets(spark):
    rows = [(k, source, 10 + k % 7) for k, source in enumerate(["a"] * 400 + ["b"] * 30 + ["c"] * 50 + [None] * 40)] + [(999, "d", 0)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    sources = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sources["taken"] - sources["target"]) <= 1).all()
    assert (got["taken"] <= 3 * got["size"]).all()
    assert abs(sources["target"].sum() - got["size"].sum()) < 1e-6
    assert (sources["target"] <= 3 * sources["size"] + 1e-6).all()


def test_fingerprints_follow_edits(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, SCHEMA).withColumn("text", F.coalesce("text", F.lit("")))
    rows = fingerprints.with_next_text(docs, ["text"], 4).withColumn("edited", fingerprints.edited_text(F.col("text"), F.col("next_text"))).collect()
    texts = [text or "" for _, text in odd_texts]
    for row in rows:
        text, following = texts[row["doc_id"]], texts[(row["doc_id"] + 1) % len(texts)]
        quarter = len(text) // 4
        assert row["edited"] == text[: len(text) - quarter] + following[:quarter]
    leaves = docs.select("doc_id", fingerprints.fingerprint(fingerprints.merkle_leaves(F.col("text"))).alias("print")).collect()
    prints = {r["doc_id"]: r["print"] for r in leaves}
    assert prints[0] == prints[1] and prints[2] == prints[3]
    assert len(set(prints.values())) == len(set(texts))


def test_near_copies_are_alike_at_every_length(spark):
    # Near copies of 398 and 402 characters, a text cut from 500 to 385, a long one with its last quarter replaced, a short one, and unrelated texts.
    text, other = (" ".join(f"{word}{k % 400}" for k, word in enumerate(prose(seed, 900).split())) for seed in (7, 8))
    pairs = [(text[:398], text[:398] + " too"), (text[:500], text[:375] + "ten letter"), (text, text[: len(text) * 3 // 4] + other[: len(text) // 4]), ("one two three four", "one two three five"), (text, other), ("ab ab " * 400, "ab ab " * 300 + "cd cd " * 100)]
    leaves = lambda name: fingerprints.merkle_leaves(F.col(name))
    docs = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, one string, other string")
    got = dict(docs.select("k", fingerprints.likeness(leaves("one"), leaves("other"))).collect())
    assert got[0] > 0.9 and got[1] > 0.7 and got[2] > 0.5 and got[3] > 0.6 and got[4] < 0.1
    assert abs(got[5] - 0.75) < 0.01  # repeats count


def test_digests_locate_an_edit(spark):
    lines = [prose(k, 12).replace("\n", "") for k in range(30)]
    edited = [*lines[:19], lines[19] + " more", *lines[20:]]
    prints = [fingerprints.fingerprint(fingerprints.merkle_leaves(F.lit("\n".join(text)))) for text in (lines, edited)]
    row = spark.range(1).select(fingerprints.differing_sections(*prints).alias("sections"), fingerprints.differing_paragraphs(*prints).alias("paragraphs")).first()
    assert (row["sections"], row["paragraphs"]) == ([2], [19])


@pytest.mark.parametrize("work, column", [
    (lambda docs: repeats.remove_repeats(docs, 200), "row_key"), (lambda docs: language.identify_language(docs, {"en": b"some text"}), "has_letter"),
    (lambda docs: mixing.mix_sources(docs.withColumn("size", F.lit(3))), "mix_key"), (mixing.mixed_documents, "mix_copies"),
])
def test_other_columns_stay(spark, work, column):
    docs = spark.createDataFrame([(k, f"some text {k}", "web", f"own {k}") for k in range(5)], f"doc_id long, text string, source string, {column} string")
    assert {r[column] for r in work(docs).select(column).collect()} <= {f"own {k}" for k in range(5)}


def test_pieces_equal_the_library(spark, odd_texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(MODEL))
    for row in encode_pieces(spark.createDataFrame(odd_texts, SCHEMA), tokenizer_file(MODEL)).collect():
        want = model.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["piece_ids"], "<u4").tolist() == want
        assert row["decoded_text"] == model.decode(want)


def test_token_files_round_trip(spark, odd_texts, scratch_dir):
    from pyarrow import fs

    file = tokenizer_file(token_files.TOKENIZER)
    tokenizer = token_files.ByteTokenizer(file).tokenizer
    want = {doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text in odd_texts}
    want[None] = [*tokenizer.encode("without an id", add_special_tokens=False).ids, 2]
    files = token_files.write_tokens(spark.createDataFrame([(None, "without an id"), *odd_texts], SCHEMA), os.path.join(scratch_dir, "ids"), file)
    start = 0
    for row in token_files.read_tokens(files).orderBy(F.asc_nulls_last("doc_id")).collect():
        assert (row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, want[row["doc_id"]])
        start += len(want[row["doc_id"]])
    first = files.first()["file"]
    store, path = fs.FileSystem.from_uri(first)
    with store.open_input_file(path) as source:
        opened = token_files.TokenFile(source)
        doc_id = int(opened.index["doc_id"][-1])
        assert [ids.tolist() for ids in opened.find(doc_id)] == [want[doc_id]]


def test_base_scores_match_brute_force(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, SCHEMA)
    counts = Counter(word for doc_id, text in odd_texts if doc_id % 3 for word in [*words_of(text), None])
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for row in scoring.score_texts(docs, docs.where("doc_id % 3 <> 0")).collect():
        tokens = [*words_of(dict(odd_texts)[row["doc_id"]]), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / room) for t in tokens), abs_tol=1e-6)
        assert row["score"] < 0


def tree_scores(texts, training):
    """Log10 probabilities by a suffix tree over all contexts, however long, from plain dictionaries."""
    line = lambda text: ("<start>", *words_of(text), "<end>")
    count = lambda length: Counter(t[k : k + length] for t in map(line, training) for k in range(len(t) - length + 1))
    grams = count(1)
    room = sum(grams.values()) - len(training) + len(grams)
    level, tree = {g: math.log((n + 1) / room) for g, n in grams.items()}, []
    while True:
        longer, after = count(len(tree) + 2), {}
        for g, n in longer.items():
            if n >= 2 and grams[g[:-1]] >= 8:
                after.setdefault(g[:-1], {})[g[-1]] = n
        kept, p = {}, {}
        for c, nexts in after.items():
            rest = 1 - sum(n - 0.5 for n in nexts.values()) / grams[c]
            gain = sum(n * (math.log((n - 0.5) / grams[c]) - level[*c[1:], w]) for w, n in nexts.items()) + (grams[c] - sum(nexts.values())) * math.log(rest)
            if gain > 2 * len(nexts):
                kept[c] = rest, {w: (n - 0.5) / grams[c] for w, n in nexts.items()}
            for w, n in nexts.items():
                shorter = level[*c[1:], w]
                p[*c, w] = math.log((n - 0.5) / grams[c] + rest * math.exp(shorter)) if c in kept else shorter
        if not kept:
            break
        tree.append(kept)
        grams, level = longer, p
    words = count(1)
    found = []
    for t in map(line, texts):
        score = 0
        for k in range(1, len(t)):
            p = (words[t[k : k + 1]] + 1) / room
            for length, kept in enumerate(tree, 1):
                rest, share = kept.get(t[k - length : k], (1, {})) if k >= length else (1, {})
                p = share.get(t[k], 0) + rest * p
            score += math.log10(p)
        found.append(score)
    return found, len(tree)


def test_scores_use_all_contexts_that_diverge(spark):
    # Phrases of every length whose last word depends on the first, up to six words back.
    phrase = lambda k, gap: " ".join([f"{'red' if k >> gap & 1 else 'blue'}", *(f"gap{gap}-{i}" for i in range(gap)), f"{'apple' if k >> gap & 1 else 'pear'}"])
    texts = [f"{prose(k, 30)} " + " ".join(f"{phrase(k, gap)} {prose(900 + k + gap, 2)}" for gap in range(6)) for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    want, longest = tree_scores(texts, texts[20:])
    assert longest == 6
    got = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, docs.where("doc_id >= 20")).collect()}
    assert np.allclose([got[k] for k in range(150)], want, atol=1e-6)


def test_scoring_in_turns_keeps_rows_and_leaves_little(spark, odd_texts, monkeypatch):
    docs = spark.createDataFrame([(None, "without an id"), odd_texts[0], *odd_texts, *((100 + k, prose(k, 400)) for k in range(60))], SCHEMA)
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    room = lambda: sum(os.path.getsize(os.path.join(folder, name)) for top in (shared, *glob.glob(f"{os.path.dirname(shared)}/shoplens-runs/text-scores-*")) for folder, _, names in os.walk(top) for name in names)
    scores = lambda: sorted((r["doc_id"] or -1, r["n_tokens"], round(r["score"], 6)) for r in scoring.score_texts(docs, docs).collect())
    before = room()
    once = scores()
    assert room() - before < 60_000  # word counts and scores, not the tree
    monkeypatch.setattr(scoring, "TURN_BYTES", 1000)
    assert scores() == once and len(once) == docs.count()


def test_equal_names_are_grouped():
    # Many names differ in their lowest bits alone.
    names = np.random.default_rng(1).integers(0, 40, 5000).astype(np.uint64) | np.uint64(1 << 60)
    order, starts = scoring._grouped(names)
    values, counts = np.unique(names, return_counts=True)
    assert (names[order[starts]] == values).all() and (np.diff(starts, append=len(order)) == counts).all()
    assert [len(part) for part in scoring._grouped(names[:0])] == [0, 0]


def test_filters_grow_with_the_names(spark):
    names = lambda start: spark.range(start, start + 3_000_000).select(F.xxhash64("id").alias("name"))
    bits = filters.name_filter(names(0), filters.filter_bits(8 * 3_000_000))
    known, others = (names(start).limit(100_000).toPandas()["name"].to_numpy().view(np.uint64) for start in (0, 5_000_000))
    assert filters.passes(bits, known).all()
    assert filters.passes(bits, others).mean() < 0.12


@pytest.mark.parametrize("job", [repeats.remove_repeats, jaccard.jaccard_groups, lambda docs: scoring.score_texts(docs, docs), lambda docs: language.identify_language(docs, language.training_samples(docs)), mixing.mixed_documents])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_sketches_of_any_length_bound_the_difference():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (0, 1, 900, 1500, 5000)]
    sets += [sets[-1][:4000], sets[-1][10:]]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    words, firsts = jaccard._sketches(np.concatenate(sets), starts)
    one, other = (side.ravel() for side in np.meshgrid(np.arange(len(sets)), np.arange(len(sets))))
    apart = jaccard._slots_apart(words, firsts, one, other)
    real = np.array([len(np.setxor1d(sets[a], sets[b])) for a, b in zip(one, other)])
    assert (apart <= real).all() and apart[(one == 4) & (other == 6)] == 10 and apart[(one == 4) & (other == 3)] > 900


def test_many_near_copies_lose_no_link(spark):
    rng = np.random.default_rng(11)
    texts = []
    for group in range(12):
        words = [f"w{group}x{n}" for n in rng.integers(0, 10**6, 120)]
        for _ in range(12):
            copy = list(words)
            for place in rng.integers(0, 120, rng.integers(0, 5)):
                copy[place] = f"n{rng.integers(0, 10**9)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = jaccard.jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(root))
