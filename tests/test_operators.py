"""Distributed operators against brute-force Python on small hand-built frames."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators.asof import asof_totals
from shoplens.operators.ntile import global_ntile, global_sum_before
from shoplens.operators.topk import newest_matching


def ntile(n, k):
    """Bucket of each 0-based position for NTILE(k) over n rows."""
    q, r = divmod(n, k)
    out = []
    for b in range(k):
        out += [b + 1] * (q + (1 if b < r else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 3, 5, 7, 23, 100])
def test_global_ntile_matches_sql_definition(spark, n):
    rnd = random.Random(n)
    # Heavy ties in the sort value; customer id breaks them.
    rows = [(i, rnd.choice([0, 0, 0, 1, 2, 5])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, v long").repartition(4)
    got = {r.customer_id: r.q for r in global_ntile(df, 5, [F.col("v").asc(), F.col("customer_id").asc()], "q").collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {cid: b for (cid, _), b in zip(order, ntile(n, 5))}
    assert got == want


def test_global_sum_before(spark):
    rnd = random.Random(7)
    rows = [(float(i) / 3, rnd.randint(0, 4)) for i in range(50)]
    df = spark.createDataFrame(rows, "s double, neg long").repartition(3)
    got = {r.s: r.neg_before for r in global_sum_before(df, [F.col("s").asc()], ["neg"]).collect()}
    acc, want = 0, {}
    for s, neg in sorted(rows):
        want[s] = acc
        acc += neg
    assert got == want


def test_asof_totals_counts_only_strictly_earlier_facts(spark):
    t0 = datetime(2024, 1, 1)
    rnd = random.Random(3)
    facts = []
    probes = []
    # Key 1 is hot (most rows, spread over many days); key 3 has facts only; key 4 probes only.
    for i in range(300):
        key = 1 if i % 3 else rnd.choice([2, 3])
        ts = t0 + timedelta(hours=rnd.randint(0, 24 * 20))
        facts.append((key, ts, 1, rnd.randint(1, 9)))
    for pid in range(120):
        key = rnd.choice([1, 1, 2, 4, None])
        ts = t0 + timedelta(hours=rnd.randint(0, 24 * 20))
        probes.append((pid, key, ts))
    # A probe at exactly a fact's time must not count that fact.
    probes.append((999, 1, facts[1][1]))
    probes.append((1000, 2, None))
    f = spark.createDataFrame(facts, "k long, ts timestamp_ntz, n long, amt long")
    p = spark.createDataFrame(probes, "pid long, k long, ts timestamp_ntz")
    got = {r.pid: (r.n, r.amt) for r in asof_totals(p, "pid", f, "k", "ts", ["n", "amt"], bucket_seconds=3600).collect()}
    for pid, key, ts in probes:
        earlier = [x for x in facts if key is not None and ts is not None and x[0] == key and x[1] < ts]
        assert got[pid] == (len(earlier), sum(x[3] for x in earlier)), pid


def test_newest_matching_equals_join_then_top_k(spark):
    rnd = random.Random(11)
    # Most of the newest rows have no match, so the candidate window must grow.
    events = [(i, rnd.randint(0, 1000), i % 10) for i in range(400)]
    known = [(k,) for k in range(10) if k not in (7, 8, 9)]
    ev = spark.createDataFrame(events, "id long, ts long, k long")
    ks = spark.createDataFrame(known, "k long")
    order = [F.col("ts").desc(), F.col("id").desc()]
    got = [r.id for r in newest_matching(ev, order, 25, lambda c: c.join(ks, "k"), start=5).collect()]
    want = [e[0] for e in sorted((e for e in events if e[2] not in (7, 8, 9)), key=lambda e: (-e[1], -e[0]))[:25]]
    assert got == want


def test_newest_matching_keeps_first_delivery(spark):
    rows = [(1, 10, "late copy", 5), (1, 10, "first copy", 1), (2, 9, "only", 1)]
    ev = spark.createDataFrame(rows, "id long, ts long, txt string, arrived long")
    got = newest_matching(ev, [F.col("ts").desc(), F.col("id").desc()], 5, lambda c: c, dedup_key="id",
                          dedup_first="arrived").collect()
    assert [(r.id, r.txt) for r in got] == [(1, "first copy"), (2, "only")]


def test_review_dates_need_an_iso_form(spark):
    from shoplens.plans.review_feed import parse_review_ts

    # Made-up dates: three valid forms, then a bare year, an offset and a word.
    rows = [("2024-05-03",), ("2024-05-03T10:11:12.000Z",), ("2024-05-03 10:11:12",), ("2024",), ("2024-05-03T10:11:12+05:30",), ("soon",)]
    found = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_review_ts(F.col("t"))).collect()]
    assert [t is not None for t in found] == [True] * 3 + [False] * 3


def test_reviews_in_partition_folders_keep_their_identity(spark, tmp_path):
    from shoplens.plans.review_feed import with_source_position

    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        pq.write_table(pa.table({"text": ["x", "y"]}), tmp_path / folder / "part-0.parquet")
    read = spark.read.parquet(str(tmp_path / "a"), str(tmp_path / "b"))
    assert with_source_position(read).select("_src_file", "_src_row").distinct().count() == 4
