"""Approximate profiles stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagewise.plans import jobs
from stagewise.plans.item_checks import ItemContext


def test_approx_distinct_within_five_percent(spark, sf001):
    est = jobs.approx_distinct_items(spark, sf001).first()[0]
    exact = jobs.distinct_item_count(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_values_thresholds_and_error(spark, sf001):
    s = ItemContext.load(spark, sf001).st
    n = s.count()
    got = {(r.column_name, r.value): r.approx_count for r in jobs.approx_top_values(spark, sf001).collect()}
    for col in ("TC_ID", "UOM", "ITEM_STATUS", "OWNINGGROUP"):
        exact = {r[0]: r[1] for r in s.where(F.col(col).isNotNull()).groupBy(col).count().collect()}
        for value, cnt in exact.items():
            if cnt >= 0.01 * n:
                assert (col, value) in got
            if cnt < 0.005 * n:
                assert (col, value) not in got
        for (c, value), approx in got.items():
            if c == col:
                assert abs(approx - exact[value]) <= 0.001 * n


def test_length_quantiles_rank_error(spark, sf001):
    s = ItemContext.load(spark, sf001).s
    rows = {r.column_name: r for r in jobs.approx_length_quantiles(spark, sf001).collect()}
    for col in ("TC_ID", "DESCRIPTION", "NAME"):
        lengths = sorted(r[0] for r in s.select(F.length(col)).where(F.col(col).isNotNull()).collect())
        m = len(lengths)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = rows[col][name]
            lo = next(i for i, x in enumerate(lengths) if x == v)
            hi = max(i for i, x in enumerate(lengths) if x == v) + 1
            assert lo - 0.01 * m <= p * m <= hi + 0.01 * m
