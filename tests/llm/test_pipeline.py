"""The corpus pipeline on small made-up tables: each stage does its work, and the whole run ends in token ids."""

import numpy as np
import pytest

import corpus_pipeline
from llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string"


@pytest.fixture(scope="module")
def rows():
    shared = prose(50, 80)
    texts = [prose(1, 200), prose(1, 200) + " more", prose(2, 150) + " " + shared, prose(3, 150) + " " + shared, None, "", "12 !", prose(4, 60)]
    return [(k, text, "en", "web" if k % 2 else None, len(text or ""), f"own {k}") for k, text in enumerate(texts)]


def test_languages_stay_without_labels(spark, rows):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3, 7}


def test_stages(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in known.collect()} == {0, 1, 2, 3, 7} and known.columns == docs.columns
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r["doc_id"] for r in single.collect()} == {0, 2, 3, 4, 5, 6, 7} and single.columns == docs.columns
    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, single, "").collect()}
    assert cut[0]["text"] == rows[0][1] and cut[0]["document"] == "own 0"
    assert len(cut[2]["text"]) == cut[2]["n_chars"] < len(rows[2][1]) - 300
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_whole_run(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in found} <= {0, 2, 3, 7} and found
    assert all(len(np.frombuffer(r["piece_ids"], "<u4")) == r["n_tokens"] > 2 for r in found)
