"""Physical plans have the intended shape: no row expansion for distinct counts, no
nested-loop joins over tables, pruned and pushed-down scans."""

import pytest

from shoplens.plans import  funnel


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [funnel.funnel, funnel.funnel_by_device, funnel.funnel_weekly])
def test_distinct_counts_without_expand(spark, sf001, job):
    assert "Expand" not in plan(job(spark, sf001))


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    p = plan(funnel.funnel(spark, sf001))
    scan = [line for line in p.splitlines() if "clickstream" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<session_id:bigint,event_type:string,event_timestamp:timestamp_ntz>" in scan
    assert "GreaterThanOrEqual(event_timestamp" in scan and "In(event_type" in scan


def test_key_checks_without_expand(spark, sf001):
    from shoplens.plans import quality

    assert "Expand" not in plan(quality.dq_key(spark, sf001))


def test_term_weights_deal_documents_once(spark):
    from shoplens.plans.text_features import apply_vocabulary, doc_terms

    docs = spark.createDataFrame([(1, "red lamp")], "id long, text string")
    words = spark.createDataFrame([("lamp", 0, 1.0)], "term string, idx int, idf double")
    assert plan(apply_vocabulary(doc_terms(docs, "id", "text"), words, "id")).count("Exchange hashpartitioning") == 1
