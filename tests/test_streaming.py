"""Streaming twins: fed in several micro-batches, stopped half way and resumed from their
checkpoint, they end in the same state as their batch twins."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows

from shoplens.catalog import REFERENCE_SQL
from shoplens.streaming import jobs

# Streamed tables and the column that orders their arrival.
ARRIVAL = {
    "clickstream": "ingested_at", "cart_lines": "added_at", "shop_orders": "order_date", "reviews": "review_date",
    "visits": "session_start", "carts": "cart_id",
}
STATIC = ("products", "shoppers", "visits", "carts", "order_lines", "return_requests", "review_feed",
          "campaign_touches", "clickstream", "cart_lines", "shop_orders", "reviews")
PARTS = 4


def stage(src: str, dst: str, upto: int) -> None:
    """Land the first `upto` of PARTS arrival-ordered files of every streamed table."""
    for name, col in ARRIVAL.items():
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        frame = table.to_pandas().sort_values(col, kind="stable")
        folder = os.path.join(dst, name)
        os.makedirs(folder, exist_ok=True)
        cuts = np.linspace(0, len(frame), PARTS + 1).astype(int)
        for i in range(upto):
            part = frame.iloc[cuts[i]:cuts[i + 1]]
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)


@pytest.fixture(scope="module")
def landing(sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    for name in STATIC:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", [
    "stream_session_event_counts", "stream_cart_totals", "stream_product_ratings", "stream_customer_ltv",
    "stream_funnel_windows", "stream_activity_feed", "stream_ingest_counters", "ingest_clickstream",
])
def test_resume_matches_batch_twin(spark, sf001, landing, tmp_path, name):
    job = getattr(jobs, name)
    src = str(tmp_path / "src")
    shutil.copytree(landing, src)
    base = str(tmp_path / "state")
    stage(sf001, src, PARTS // 2)
    first = job(spark, src, base=base, files_per_batch=1).count()
    assert first > 0
    stage(sf001, src, PARTS)
    assert_same_rows(job(spark, src, base=base, files_per_batch=1), sf001, REFERENCE_SQL[name])
    # Caught up: running again reads nothing new and changes nothing.
    assert_same_rows(job(spark, src, base=base), sf001, REFERENCE_SQL[name])


def test_late_event_updates_its_old_window(spark, sf001, landing, tmp_path):
    src = str(tmp_path / "src")
    shutil.copytree(landing, src)
    stage(sf001, src, PARTS)
    base = str(tmp_path / "state")
    before = {(r.window_days, r.window_start): r for r in jobs.stream_funnel_windows(spark, src, base=base).collect()}
    day = min(k[1] for k in before if k[0] == 1)
    # A made-up purchase arriving days late for a session that never purchased on that day.
    table = pq.read_table(os.path.join(sf001, "clickstream.parquet"))
    late = table.slice(0, 1).to_pandas()
    late["event_id"] = 10**12
    late["session_id"] = 10**12
    late["event_type"] = "purchase"
    late["event_timestamp"] = day
    late["ingested_at"] = late["ingested_at"].max() + np.timedelta64(5, "D")
    pq.write_table(pa.Table.from_pandas(late, schema=table.schema, preserve_index=False),
                   os.path.join(src, "clickstream", "part-999.parquet"))
    after = {(r.window_days, r.window_start): r for r in jobs.stream_funnel_windows(spark, src, base=base).collect()}
    assert after[(1, day)].purchase_sessions == before[(1, day)].purchase_sessions + 1
    changed = [k for k in after if after[k] != before.get(k)]
    assert len(changed) == 2  # the day and its week


@pytest.mark.parametrize("name", [
    "stream_session_event_counts", "stream_product_ratings", "stream_customer_ltv", "stream_funnel_windows",
    "stream_activity_feed", "stream_ingest_counters", "ingest_clickstream",
])
def test_files_landing_newest_first_lose_no_rows(spark, sf001, landing, tmp_path, name):
    staged, src, base = str(tmp_path / "staged"), str(tmp_path / "src"), str(tmp_path / "state")
    stage(sf001, staged, PARTS)
    shutil.copytree(landing, src)
    for part in reversed(range(PARTS)):
        for table in ARRIVAL:
            os.makedirs(os.path.join(src, table), exist_ok=True)
            shutil.copy(os.path.join(staged, table, f"part-{part:03d}.parquet"), os.path.join(src, table))
        if part in (PARTS // 2, 0):
            result = getattr(jobs, name)(spark, src, base=base, files_per_batch=1)
    assert_same_rows(result, sf001, REFERENCE_SQL[name])


def test_reopened_cart_line_counts_again(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "cart_lines.parquet"))
    # Made-up versions of one line: removed, then put back.
    versions = table.slice(0, 1).to_pandas().iloc[[0, 0]].reset_index(drop=True)
    versions["cart_id"], versions["quantity"], versions["unit_price"] = 1, 2, versions["unit_price"] * 0 + 50
    versions["removed_at"] = [versions["added_at"][0], None]
    os.makedirs(tmp_path / "src" / "cart_lines")
    pq.write_table(pa.Table.from_pandas(versions, schema=table.schema, preserve_index=False, safe=False), tmp_path / "src" / "cart_lines" / "0.parquet")
    assert [float(r.total_value) for r in jobs.stream_cart_totals(spark, str(tmp_path / "src"), base=str(tmp_path / "state")).collect()] == [100.0]


def test_stored_totals_follow_every_batch(spark, sf0001, tmp_path):
    from shoplens.plans.upkeep import repair_stored_totals
    from shoplens.sources.store import TableStore

    src, base = str(tmp_path / "src"), str(tmp_path / "state")
    shutil.copytree(sf0001, src)
    os.chmod(src, 0o755)  # the copy of a read-only folder is read-only
    stage(sf0001, src, PARTS)
    jobs.stream_cart_totals(spark, src, base=base, files_per_batch=1)
    store = TableStore(spark, f"{base}/shop", sf0001)
    assert store.version() == PARTS
    left = repair_stored_totals(spark, store.tables(), str(tmp_path / "repair")).where("table_name = 'carts'")
    # Carts without any line are not seen by the stream.
    seen = store.tables().cart_lines.selectExpr("cart_id as row_id").distinct()
    assert left.join(seen, "row_id").isEmpty()


@pytest.mark.parametrize("name", ["stream_funnel_windows", "stream_cart_totals"])
def test_compaction_changes_no_result(spark, sf0001, tmp_path, name):
    src, base = str(tmp_path / "src"), str(tmp_path / "state")
    os.makedirs(src)
    stage(sf0001, src, 2)
    job = getattr(jobs, name)
    reader = job(spark, src, base, 1)
    before = sorted(reader.collect())
    kept = jobs.STREAM_TOTALS[job](spark, jobs.StreamDirs(spark, name, base))
    report = {log: (old, new) for log, old, new in kept.compact()}
    assert report["totals"][1] == len(before) <= report["totals"][0]
    assert sorted(reader.collect()) == before  # a reader of the old rows goes on
    assert sorted(job(spark, src, base, 1).collect()) == before
    stage(sf0001, src, PARTS)
    assert_same_rows(job(spark, src, base, 1), sf0001, REFERENCE_SQL[name])


def test_batch_reads_only_its_partitions_and_replays_count_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from shoplens.streaming.common import KeptTotals, id_part

    kept = KeptTotals(spark, str(tmp_path / "log"), ("id",), ("owner",), ("n",), id_part("id"))
    batch = lambda *rows: spark.createDataFrame(list(rows), "id long, owner string, n int")
    kept.add(batch((1, "a", 5), (9 << 20, "b", 1)), 0)
    for _ in range(2):  # the second time as after a failure
        assert kept.add(batch((1, "a", 7), (2, "a", 1)), 1).count() == 1
    assert {r["owner"]: r["n"] for r in kept.totals("owner string, n long").collect()} == {"a": 8, "b": 1}
    plan = kept.held([0])._jdf.queryExecution().executedPlan().toString()
    assert "_part" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert kept.held([0]).where(F.col("id") > 2).isEmpty()
