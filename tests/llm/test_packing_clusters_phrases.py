"""Packing, centroid clusters and phrases against brute force and the tokenizer library."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from llm.conftest import prose
from shoplens.llm import clusters, collocations, packing, token_files
from shoplens.llm.textbytes import tokenizer_file


@pytest.mark.parametrize("sizes", [[], [1], [1023, 1, 1024], [5000, 3, 700, 700, 700, 1], [300] * 40])
def test_packed_sequences_are_full(sizes):
    sizes = np.array(sizes, np.int64)
    found = packing.pack(sizes)
    for document, size in enumerate(sizes):
        own = found[found[:, 0] == document]
        assert own[:, 1].tolist() == (np.cumsum(own[:, 2]) - own[:, 2]).tolist() and own[:, 2].sum() == size
    lengths = []
    for sequence in range(found[:, 3].max(initial=-1) + 1):
        own = found[found[:, 3] == sequence]
        own = own[own[:, 4].argsort()]
        assert own[:, 4].tolist() == (np.cumsum(own[:, 2]) - own[:, 2]).tolist()
        lengths.append(int(own[:, 2].sum()))
    assert sum(lengths) == sizes.sum()
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths)


def test_packing_balances_cost():
    sizes = np.random.default_rng(3).integers(1, 900, 2000)
    found = packing.pack(sizes)
    costs = np.bincount(found[:, 3], found[:, 2] + found[:, 2] ** 2 / 1024)
    in_order = np.bincount(np.cumsum(sizes) // 1024, sizes + sizes**2 / 1024)
    assert costs[:-10].std() < in_order[:-1].std() / 2
    assert len(found) < len(sizes) * 1.5


def test_packed_ids_equal_the_library(spark, odd_texts):
    file = tokenizer_file(token_files.TOKENIZER)
    tokenizer = token_files.ByteTokenizer(file).tokenizer
    docs = spark.createDataFrame([(k, text, 0) for k, text in [*odd_texts, (None, "no id")]], "doc_id long, text string, length int")
    got = {}
    for row in packing.pack_documents(docs, file).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert (row["start"], row["length"]) == (len(got.setdefault(row["doc_id"], [])), len(ids))
        got[row["doc_id"]] += ids
    assert got == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in [*odd_texts, (None, "no id")]}


def brute_clusters(vectors, ids, k, rounds):
    points = np.floor(256 * vectors).astype(np.int64)
    centres = points[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:k]]
    for at in range(rounds + 1):
        distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
        own = distances.argmin(axis=1)
        if at < rounds:
            centres = np.stack([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return own, distances.min(axis=1), centres


@pytest.mark.parametrize("rows, scale", [(300, 1.0), (7, 1.0), (300, 0.004), (200, 300.0)])
def test_clusters_match_brute_force(spark, rows, scale):
    # A small scale gives few distinct integers, so many ties.
    vectors = np.random.default_rng(rows).normal(size=(rows, 8)) * scale
    vectors[rows // 2 :] = vectors[: rows - rows // 2]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [1.0] * 7, 1), (1003, [None] + [1.0] * 7, 1), (1004, [float("nan")] + [1.0] * 7, 1), (1005, [float("inf")] + [1.0] * 7, 1)]
    table = spark.createDataFrame([(k, v.tolist(), k) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, centroids = clusters.cluster_vectors(table, width=8, centroids=12)
    own, distances, centres = brute_clusters(vectors, range(rows), 12, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == {k: (own[k], distances[k]) for k in range(rows)}
    assert [r["components"] for r in centroids.orderBy("cluster").collect()] == centres.tolist()


def test_clusters_of_nothing(spark):
    assert [df.count() for df in clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))] == [0, 0]


def brute_phrases(rows, least):
    count, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            count.update((lang or "und", tuple(found[a:b])) for a in range(len(found)) for b in range(a + 1, min(a + 5, len(found)) + 1))
    frequent = {key: n for key, n in count.items() if n >= least and len(key[1]) > 1}
    inside = {(lang, p[a:b]) for (lang, p), n in frequent.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1) if b - a < len(p) and n == count[lang, p[a:b]]}
    out = set()
    for (lang, p), n in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * n * words[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), n, count[lang, p[:k]], count[lang, p[k:]], words[lang], score))
    return out


@pytest.mark.parametrize("ranked_only", [True, False])
def test_phrases_match_brute_force(spark, monkeypatch, ranked_only):
    rows = [("en" if k % 3 else None, f"{prose(k, 80)}. Quiet Green hills, far away! a a a a a a\t{prose(k, 5)};x") for k in range(60)] + [("en", None), (None, ""), ("und", " .\n"), ("de", "short")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(3)
    if not ranked_only:
        # Few ranked units: most pairs go by name.
        monkeypatch.setattr(collocations, "RANKED", 4)
        monkeypatch.setattr(collocations, "TILE_BITS", 1)
        monkeypatch.setattr(collocations, "TILES_A_SIDE", 2)
    found = collocations.find_phrases(docs, least=12)
    assert {tuple(r) for r in found.collect()} == brute_phrases(rows, 12)
    best = collocations.best_phrases(found, 5).where("lang = 'en'").orderBy("rank").collect()
    want = sorted((r for r in brute_phrases(rows, 12) if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:5]
    assert [r["phrase"] for r in best] == [r[1] for r in want] and [r["rank"] for r in best] == [1, 2, 3, 4, 5]


def test_busy_tiles_are_counted_like_others():
    draw = np.random.default_rng(1)
    left, right = (np.minimum(draw.geometric(0.01, 200_000), collocations.RANKED - 1) for _ in range(2))
    pairs = collocations.PairCounts()
    pairs.add(left, right)
    pairs.add(left[:1000], right[:1000])
    assert pairs.dense and pairs.sparse
    got = {(a, b): n for part in pairs.take() for a, b, n in zip(*(c.tolist() for c in part), strict=True)}
    assert got == Counter(zip([*left.tolist(), *left[:1000].tolist()], [*right.tolist(), *right[:1000].tolist()], strict=True))


def test_no_phrases_in_an_empty_table(spark):
    assert collocations.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
