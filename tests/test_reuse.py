"""Reports that read a derived layer many times build it once, and accidents are summed before anything is ranked."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadrisk.operators.segments import sums_by_category, usual
from roadrisk.plans.data import shared_layers


def test_reports_of_one_job_share_the_analytics_layer(spark, small_dir):
    with shared_layers(spark, small_dir) as data:
        assert all("/analytics-" in f for f in data.analytics.inputFiles())
        assert all("/segments-" in f for f in data.segments.inputFiles())


def test_usual_category_comes_from_sums(spark):
    rows = [("s", "PR", "1", kind, 1) for kind in ["b", "a", "b", "a", None, None, None]] + [("t", "PR", "1", None, None)]
    sums = sums_by_category(spark.createDataFrame(rows, "trecho string, uf string, br string, kind string, x int"), ["kind"], {"x": F.col("x")})
    assert sums.count() == 4
    found = sums.groupBy("trecho").agg(usual("kind").alias("kind"), F.sum("x").alias("x")).collect()
    assert {r.trecho: (r.kind, r.x) for r in found} == {"s": ("a", 7), "t": (None, None)}
