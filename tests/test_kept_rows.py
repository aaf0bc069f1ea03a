"""Rows and settings that must not get lost."""

import os
from datetime import datetime

from shoplens.plans.funnel import device_conversion, funnel_by_device
from shoplens.session import build_session
from shoplens.sources.review_export import read_review_export_csv
from shoplens.sources.tables import SCHEMAS


def test_device_with_only_searches_stays_in_the_funnels(spark, scratch_dir):
    at = datetime(2024, 6, 28, 12)
    tables = {
        "clickstream": [{"event_id": 1, "session_id": 1, "event_type": "search", "event_timestamp": at, "ingested_at": at}],
        "visits": [{"session_id": 1, "customer_id": 1, "device": "tablet", "session_start": at}],
    }
    for name, rows in tables.items():
        full = [tuple(row.get(field.name) for field in SCHEMAS[name]) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    assert [tuple(r) for r in funnel_by_device(spark, scratch_dir).collect()] == [("tablet", 0, 0, 0, 0, 0.0)]
    assert [tuple(r) for r in device_conversion(spark, scratch_dir).collect()] == [("tablet", None)]


def test_short_export_lines_are_kept(spark, scratch_dir):
    # Reviews made up for the test; the second line lacks its last field.
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as file:
        file.write("a,b,c,d,e,f,g,h,i\nAnn,p,IN,1 review,2024-05-03,Rated 4 out of 5 stars,Fine,Good,2024-05-01\nBob,p,IN,1 review,2024-05-03,Rated 4 out of 5 stars,Fine,Good\n")
    assert [r[-1] for r in read_review_export_csv(spark, path).collect()] == ["2024-05-01", None]


def test_shuffle_partitions_stay_as_set(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == before
