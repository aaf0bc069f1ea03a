"""Repairs and erasures change the stored tables once, together, and leave everything else alone."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import upkeep
from shoplens.sources import store as stores
from shoplens.sources.tables import shop_tables


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_repair_finds_nothing(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(stores, "PART_BITS", 7)  # many parts
    first = upkeep.repair_stored_totals(spark, odd, scratch_dir)
    assert first.count() > 0
    before, after = shop_tables(spark, odd), stores.TableStore(spark, scratch_dir, odd).tables()
    assert upkeep.repair_stored_totals(spark, odd, scratch_dir).count() == 0
    for name in ("visits", "carts", "products", "shoppers"):
        key = stores.key_of(name)
        fixed = first.where(F.col("table_name") == name).select(F.col("row_id").alias(key))
        assert rows(before[name].join(fixed, key, "anti")) == rows(after[name].join(fixed, key, "anti"))
        assert after[name].schema == before[name].schema and after[name].count() == before[name].count()


def test_only_touched_parts_are_rewritten(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(stores, "PART_BITS", 7)
    kept = stores.TableStore(spark, scratch_dir, odd)
    one = shop_tables(spark, odd).visits.orderBy("session_id").limit(1).select("session_id", F.lit(77).alias("total_events"))
    kept.update({"visits": one})
    log = spark.read.parquet(f"{scratch_dir}/_log")
    assert log.count() == 1 and log.first()["row_count"] <= 1 << 7
    assert kept.tables().visits.where("total_events = 77").join(one, "session_id").count() == 1


def test_interrupted_commit_changes_nothing(spark, odd, scratch_dir):
    kept = stores.TableStore(spark, scratch_dir, odd)
    visits = shop_tables(spark, odd).visits.select("session_id", F.lit(1).alias("total_events"))
    broken = shop_tables(spark, odd).carts.select("cart_id", F.raise_error(F.lit("stopped")).cast("decimal(12,2)").alias("total_value"))
    with pytest.raises(Exception, match="stopped"):
        kept.update({"visits": visits, "carts": broken})
    assert kept.version() == 0 and rows(kept.tables().visits) == rows(shop_tables(spark, odd).visits)


def test_erasure_leaves_nothing_of_a_shopper(spark, odd, scratch_dir):
    before = shop_tables(spark, odd)
    chosen = upkeep.busiest_shopper(before)
    report = {r["table_name"]: r for r in upkeep.erase_shoppers(spark, odd, [chosen, -5], scratch_dir).collect()}
    after = stores.TableStore(spark, scratch_dir, odd).tables()
    for name in upkeep.ERASED_TABLES:
        assert report[name]["removed_rows"] + report[name]["kept_rows"] == before[name].count()
        assert after[name].count() == report[name]["kept_rows"]
        assert after[name].exceptAll(before[name]).isEmpty()
        if "customer_id" in after[name].columns:
            assert after[name].where(F.col("customer_id") == chosen).isEmpty()
    assert report["shoppers"]["removed_rows"] == 1
    again = upkeep.erase_shoppers(spark, odd, [chosen], scratch_dir)
    assert again.agg(F.sum("removed_rows")).first()[0] == 0
