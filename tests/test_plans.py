"""Plan shapes that matter at scale, and results that do not depend on partitioning."""

from __future__ import annotations

from lodestar.operators import documents, insights, search
from lodestar.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_aggregate_partially_before_the_shuffle(spark, root):
    gold_r = documents.review_documents(read_table(spark, root, "reviews"), read_table(spark, root, "listings"))
    p = _plan(insights.business_kpis(gold_r))
    assert "partial_count" in p


def test_results_do_not_depend_on_partition_count(spark, root):
    l, r = read_table(spark, root, "listings"), read_table(spark, root, "reviews")
    outs = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        gold_r = documents.review_documents(r.repartition(int(n)), l)
        outs.append((sorted(insights.business_kpis(gold_r).collect()),
                     sorted(insights.feedback_archive(gold_r, n=10).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1]


def test_newest_reviews_are_sorted_once(spark, root):
    latest = documents.latest_review_versions(read_table(spark, root, "reviews")).drop("versions", "copies")
    assert _plan(latest).count("Sort [") == 1
