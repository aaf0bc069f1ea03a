"""Embedding groups against brute force, and the URL filter's rules."""

import numpy as np

from shoplens.llm.url_filter import judge_urls
from shoplens.llm.vectors import near_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def test_embedding_groups_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] + draw.normal(size=16) * 0.12).astype(np.float32).tolist(), k % 2) for k in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 0), (402, [0.0] * 16, 0), (403, rows[0][1], None), (404, [float("nan")] * 16, 1), (405, [1.0, 2.0], 1), (406, [1.0, 2.0], 1)]
    sound = [r for r in rows if r[1] and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for k, (a, x, label) in enumerate(sound):
        for b, y, other in sound[k + 1 :]:
            if label == other and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {k: (links[k], group[k], group[k] == k) for k in links}
    assert sum(links.values()) > 100
    assert near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_longest_rule_decides(spark):
    # Addresses made up for the test.
    urls = ["https://a.Example.org/es/1?x=/y", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org", "https://x.com/de/", "ftp://x.com/fr/1#a", "no address", None, "http://x.net/1"]
    rows = [(k, url, "kept") for k, url in enumerate(urls)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, label string")).collect()}
    assert [got[k]["rule"] for k in range(9)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/", "com/fr/", None, None, None]
    assert [got[k]["verdict"] for k in (0, 1, 2, 4, 5)] == ["block", "block", "allow", "block", "allow"]
    assert (got[0]["host"], got[0]["path"], got[6]["host"], got[7]["path"]) == ("a.example.org", "/es/1", "", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
