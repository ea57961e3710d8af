"""Retries, model calls, vector lengths and plans that must hold for large inputs."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from lodestar.operators import answering, search
from lodestar.plans import jobs
from lodestar.sources.tables import MissingColumns, read_table, write_version
from lodestar.streaming.pipelines import read_all_versions_once


def test_vectors_of_another_length_are_an_error():
    with pytest.raises(ValueError, match="2 components"):
        search._matrix(pa.array([[1.0, 2.0], [1.0, 2.0, 3.0]]), 2)
    assert search._matrix(pa.array([[1.0, 2.0], None]), 2).tolist() == [[1, 2], [0, 0]]


def test_hits_of_a_retried_batch_are_read(spark, tmp_path):
    rows = spark.range(3)
    write_version(rows, str(tmp_path / "hits"), 0)
    os.makedirs(tmp_path / "hits" / "v=1")  # an attempt that never finished
    write_version(rows, str(tmp_path / "hits"), 1)
    assert read_all_versions_once(spark, str(tmp_path / "hits"), "id long").count() == 6


def test_default_answer_uses_all_evidence():
    evidence = answering.DIVIDER.join(f"NAME {i}\nplace\n\nhead\nbody{i} text" for i in range(3))
    said = answering.extractive_generator([{"role": "user", "content": f"EVIDENCE:\n{evidence}"}], 0.0, 90)
    assert all(f"Name {i}" in said for i in range(3))


@pytest.mark.parametrize("job, early", [("business_kpis", "partial_count"), ("recent_praise", "WindowGroupLimit"),
                                        ("feedback_archive", "WindowGroupLimit"), ("latest_reviews", "WindowGroupLimit")])
def test_reviews_are_reduced_before_their_first_shuffle(spark, root, job, early):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, job)(spark, root)._jdf.queryExecution().sparkPlan().toString()
        physical = getattr(jobs, job)(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert early in plan
    scan = physical[:physical.index("reviews.parquet")]
    assert early in scan[scan.rindex("Exchange"):]


def test_a_taken_path_is_refused_and_left_alone(spark, root, tmp_path):
    out = str(tmp_path / "chunks")
    rows = jobs.business_chunks(spark, root, out=out).count()
    with pytest.raises(AnalysisException):
        jobs.business_chunks(spark, root, out=out)
    assert spark.read.parquet(out).count() == rows


def test_a_missing_column_is_an_error(spark, root, tmp_path):
    read_table(spark, root, "reviews").drop("stars").write.parquet(str(tmp_path / "reviews.parquet"))
    with pytest.raises(MissingColumns, match="stars"):
        read_table(spark, str(tmp_path), "reviews")
